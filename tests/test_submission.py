"""The prediction file: one CSV, header Id,Expected, binary order by vlog then trait, NA for nulls."""

from __future__ import annotations

import glob
import os
import tempfile

from traitlens.plans.model_jobs import write_submission


def test_submission_file_layout(spark):
    # Made-up predictions; VLOG10 sorts between VLOG1 and VLOG2 in binary order.
    preds = spark.createDataFrame(
        [("VLOG2", 1.0, 2.0, 3.0, 4.0, 5.0), ("VLOG10", 1.5, None, 3.5, 4.5, 5.5), ("VLOG1", 0.1, 0.2, 0.3, 0.4, 0.5)],
        "vlog_id string, Extr double, Agr double, Cons double, Emot double, Open double",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="traitlens-sub-"), "predictions_csv")
    write_submission(preds, out)
    parts = glob.glob(os.path.join(out, "*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Id,Expected"
    ids = [line.split(",")[0] for line in lines[1:]]
    assert len(ids) == 15
    assert ids[:5] == ["VLOG1_Agr", "VLOG1_Cons", "VLOG1_Emot", "VLOG1_Extr", "VLOG1_Open"]
    assert ids[5:10] == [f"VLOG10_{t}" for t in ["Agr", "Cons", "Emot", "Extr", "Open"]]
    assert "VLOG10_Agr,NA" in lines
