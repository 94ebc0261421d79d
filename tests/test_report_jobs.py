"""Quality, report and correlation jobs compared with their reference SQL on the odd tables."""

from __future__ import annotations

import pytest

from conftest import duck
from traitlens.plans import entity_jobs
from traitlens.plans import reference_sql as sql


def test_feature_profile_counts(spark, odd):
    prof = {r["column"]: r for r in entity_jobs.feature_profile(spark, odd).collect()}
    ft = duck(odd).sql(sql.FEATURE_TABLE_SQL).df()
    for col in ft.columns:
        if col == "vlog_id":
            continue
        assert prof[col]["n"] + prof[col]["n_null"] == len(ft)
        assert prof[col]["n_null"] == int(ft[col].isna().sum())
