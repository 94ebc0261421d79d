"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests.

Each constant is a standalone query over the project's tables registered as
views under their own names. The statements are written for clarity, not
speed: they restate each job's definition on one machine so the Spark jobs can
be compared with them on small data. Shared steps are CTE fragments.
"""

from __future__ import annotations

# Word token pattern (RE2 syntax, same meaning as the Spark tokeniser).
_TOKEN_RE = r"'[\p{L}\p{N}_]+(?:[''’][\p{L}\p{N}_]+)*'"

# Distinct rows of transcript files, vlog id, current delivery and its lines.
_CURRENT = """
tl AS (SELECT DISTINCT file_path, received_at, line_no, line FROM transcript_lines),
tx AS (
  SELECT *, left(string_split(file_path, '/')[-1], length(string_split(file_path, '/')[-1]) - 4) AS vlog_id
  FROM tl WHERE suffix(file_path, '.txt')
),
cur AS (
  SELECT vlog_id, file_path, received_at FROM (SELECT DISTINCT vlog_id, file_path, received_at FROM tx)
  QUALIFY row_number() OVER (PARTITION BY vlog_id ORDER BY received_at DESC, file_path DESC) = 1
),
cl AS (
  SELECT tx.vlog_id, tx.line_no,
         CASE WHEN suffix(tx.line, chr(13)) THEN left(tx.line, length(tx.line) - 1) ELSE tx.line END AS line,
         tx.file_path, tx.received_at
  FROM tx JOIN cur USING (vlog_id, file_path, received_at)
),
listed AS (SELECT DISTINCT vlog_id FROM vlog_gender)
"""

_TOKENS = (
    _CURRENT
    + f""",
tok AS (
  SELECT vlog_id, unnest(regexp_extract_all(lower(line), {_TOKEN_RE})) AS word
  FROM cl WHERE vlog_id IN (SELECT vlog_id FROM listed)
),
wc AS (SELECT vlog_id, word, count(*)::BIGINT AS n FROM tok GROUP BY vlog_id, word),
stop AS (SELECT DISTINCT word FROM stop_words)
"""
)

_LEXICAL = (
    _TOKENS
    + """,
lex AS (
  SELECT vlog_id,
         sum(n)::BIGINT AS n_tokens,
         sum(CASE WHEN word = 'i' THEN n ELSE 0 END)::BIGINT AS sum_i,
         sum(CASE WHEN word = 'you' THEN n ELSE 0 END)::BIGINT AS sum_you,
         sum(CASE WHEN word IN (SELECT word FROM stop) THEN n END) AS n_stop
  FROM wc GROUP BY vlog_id
),
lexf AS (
  SELECT vlog_id, n_tokens, sum_i, sum_i / n_tokens AS prop_i, sum_you, sum_you / n_tokens AS prop_you,
         CASE WHEN sum_i + sum_you = 0 THEN 0.0 ELSE sum_i / (sum_i + sum_you) END AS prop_you_i,
         n_stop / n_tokens AS prop_sw
  FROM lex
)
"""
)

_EMOTIONS = [
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "negative",
    "positive",
    "sadness",
    "surprise",
    "trust",
]

_SENTIMENT = (
    _LEXICAL
    + """,
merged AS (
  SELECT word, coalesce(e.sentiment, '0') AS sentiment, coalesce(p.sentiment, '0') AS polarity
  FROM emotion_lexicon e FULL JOIN polarity_lexicon p USING (word)
),
hits AS (
  SELECT wc.vlog_id, m.sentiment, m.polarity, wc.n
  FROM wc JOIN merged m USING (word) WHERE wc.word NOT IN (SELECT word FROM stop)
),
ht AS (
  SELECT vlog_id, sum(n) AS n_hits,
         sum(CASE WHEN polarity = 'positive' THEN n ELSE 0 END)::BIGINT AS num_pos,
         sum(CASE WHEN polarity = 'negative' THEN n ELSE 0 END)::BIGINT AS num_neg,
         """
    + ",\n         ".join(
        f"sum(CASE WHEN sentiment = '{e}' THEN n ELSE 0 END) / sum(n) AS {e}" for e in _EMOTIONS
    )
    + """
  FROM hits GROUP BY vlog_id
),
sent AS (
  SELECT vlog_id, """
    + ", ".join(_EMOTIONS)
    + """,
         CASE WHEN num_pos + num_neg > 0 THEN num_pos END AS num_pos,
         CASE WHEN num_pos + num_neg > 0 THEN num_neg END AS num_neg,
         CASE WHEN num_pos + num_neg > 0 THEN num_pos / (num_pos + num_neg) END AS nPos_to_nPsNg,
         CASE WHEN num_pos + num_neg > 0 THEN num_pos / (num_pos + num_neg) END AS prop_positive,
         CASE WHEN num_pos + num_neg > 0 THEN num_neg / (num_pos + num_neg) END AS prop_negative
  FROM ht
)
"""
)

_ENTITIES = """
ent AS (
  SELECT g.vlog_id,
         CASE WHEN g.gender IS NULL THEN NULL WHEN g.gender = 'Male' THEN 0 ELSE 1 END::INTEGER AS gender,
         s.Extr, s.Agr, s.Cons, s.Emot, s.Open,
         CASE WHEN isnan(a.time_speaking) THEN NULL ELSE a.time_speaking END AS time_speaking,
         CASE WHEN isnan(a.voice_rate) THEN NULL ELSE a.voice_rate END AS voice_rate,
         CASE WHEN isnan(a.pitch_mean) THEN NULL ELSE a.pitch_mean END AS pitch_mean,
         CASE WHEN isnan(a.pitch_sd) THEN NULL ELSE a.pitch_sd END AS pitch_sd,
         CASE WHEN isnan(a.energy_mean) THEN NULL ELSE a.energy_mean END AS energy_mean,
         CASE WHEN isnan(a.turn_count) THEN NULL ELSE a.turn_count END AS turn_count,
         CASE WHEN isnan(a.gaze_share) THEN NULL ELSE a.gaze_share END AS gaze_share,
         CASE WHEN isnan(a.motion_level) THEN NULL ELSE a.motion_level END AS motion_level
  FROM (SELECT DISTINCT vlog_id, gender FROM vlog_gender) g
  LEFT JOIN (SELECT DISTINCT * FROM impression_scores) s USING (vlog_id)
  LEFT JOIN (SELECT DISTINCT * FROM av_features) a USING (vlog_id)
)
"""

_FEATURES = (
    _SENTIMENT
    + ","
    + _ENTITIES
    + """,
ft AS (
  SELECT ent.*, lexf.sum_i, lexf.prop_i, lexf.sum_you, lexf.prop_you, lexf.prop_you_i, lexf.prop_sw,
         """
    + ", ".join(f"sent.{e}" for e in _EMOTIONS)
    + """,
         sent.num_pos, sent.num_neg, sent.nPos_to_nPsNg, sent.prop_positive, sent.prop_negative
  FROM ent LEFT JOIN lexf USING (vlog_id) LEFT JOIN sent USING (vlog_id)
)
"""
)

INGEST_TRANSCRIPTS_SQL = (
    "WITH "
    + _CURRENT
    + """
SELECT vlog_id, string_agg(line, chr(10) ORDER BY line_no) AS text, file_path, received_at,
       count(*)::BIGINT AS n_lines
FROM cl GROUP BY vlog_id, file_path, received_at
"""
)

CORPUS_SNAPSHOTS_SQL = """
WITH steps AS (SELECT DISTINCT batch FROM load_batches),
arrived AS (
  SELECT DISTINCT s.batch, l.file_path, l.received_at, l.line_no,
         CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS line,
         regexp_extract(l.file_path, '([^/]*)[.]txt$', 1) AS vlog_id
  FROM steps s JOIN load_batches r ON r.batch <= s.batch
  JOIN transcript_lines l ON l.file_path = r.file_path AND l.received_at = r.received_at
    AND l.line_no BETWEEN r.first_line AND r.last_line
  WHERE suffix(l.file_path, '.txt')
),
newest AS (
  SELECT * FROM arrived
  QUALIFY rank() OVER (PARTITION BY batch, vlog_id ORDER BY received_at DESC, file_path DESC) = 1
)
SELECT batch, vlog_id, string_agg(line, chr(10) ORDER BY line_no) AS text,
       file_path, received_at, count(*)::BIGINT AS n_lines
FROM newest GROUP BY batch, vlog_id, file_path, received_at
"""

TOKENIZE_TRANSCRIPTS_SQL = (
    "WITH "
    + _CURRENT
    + f""",
lt AS (
  SELECT vlog_id, line_no, regexp_extract_all(lower(line), {_TOKEN_RE}) AS toks
  FROM cl WHERE vlog_id IN (SELECT vlog_id FROM listed)
),
off AS (
  SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY vlog_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM lt
)
SELECT vlog_id, (before + i)::BIGINT AS pos, toks[i] AS word
FROM off, range(1, len(toks) + 1) r(i)
"""
)

WORD_COUNTS_SQL = "WITH " + _TOKENS + "SELECT vlog_id, word, n FROM wc"

TOP_WORDS_PER_VLOG_SQL = (
    "WITH "
    + _TOKENS
    + """
SELECT vlog_id, rank::INTEGER AS rank, word, n FROM (
  SELECT vlog_id, word, n, row_number() OVER (PARTITION BY vlog_id ORDER BY n DESC, word) AS rank FROM wc
) WHERE rank <= 6
"""
)

FREQUENT_WORDS_SQL = (
    "WITH "
    + _TOKENS
    + """
SELECT word, n, (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank FROM (
  SELECT word, sum(n)::BIGINT AS n FROM wc WHERE word NOT IN (SELECT word FROM stop) GROUP BY word
) WHERE n >= 370
"""
)

FREQUENT_WORDS_KEEP_I_SQL = (
    "WITH "
    + _TOKENS
    + """
SELECT word, n, (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank FROM (
  SELECT word, sum(n)::BIGINT AS n FROM wc
  WHERE word NOT IN (SELECT word FROM stop WHERE word <> 'i') GROUP BY word
) WHERE n >= 370
"""
)

TERM_PROPORTIONS_SQL = (
    "WITH "
    + _TOKENS
    + "SELECT vlog_id, word, n, n / sum(n) OVER (PARTITION BY vlog_id) AS prop_word_vlog FROM wc"
)

STOP_WORD_SHARE_SQL = "WITH " + _LEXICAL + "SELECT vlog_id, prop_sw FROM lexf"

MARKER_WORD_USAGE_SQL = (
    "WITH " + _LEXICAL + "SELECT vlog_id, sum_i, prop_i, sum_you, prop_you FROM lexf"
)

MARKER_WORD_RATIO_SQL = "WITH " + _LEXICAL + "SELECT vlog_id, prop_you_i FROM lexf"

LEXICAL_FEATURES_SQL = "WITH " + _LEXICAL + "SELECT * FROM lexf"

CORPUS_VOCABULARY_SQL = (
    "WITH "
    + _TOKENS
    + """
SELECT word, sum(n)::BIGINT AS n, count(*)::BIGINT AS n_vlogs, word IN (SELECT word FROM stop) AS is_stop
FROM wc GROUP BY word
"""
)

MERGE_LEXICONS_SQL = """
SELECT word, coalesce(e.sentiment, '0') AS sentiment, coalesce(p.sentiment, '0') AS polarity
FROM emotion_lexicon e FULL JOIN polarity_lexicon p USING (word)
"""

POLARITY_SHARES_SQL = (
    "WITH "
    + _SENTIMENT
    + """
SELECT vlog_id, num_pos / (num_pos + num_neg) AS prop_positive, num_neg / (num_pos + num_neg) AS prop_negative
FROM ht WHERE num_pos + num_neg > 0
"""
)

POLARITY_COUNTS_SQL = (
    "WITH "
    + _SENTIMENT
    + """
SELECT vlog_id, num_pos, num_neg, num_pos / (num_pos + num_neg) AS nPos_to_nPsNg,
       num_pos / (num_pos + num_neg) AS prop_positive, num_neg / (num_pos + num_neg) AS prop_negative
FROM ht WHERE num_pos + num_neg > 0
"""
)

EMOTION_SHARES_SQL = "WITH " + _SENTIMENT + "SELECT vlog_id, " + ", ".join(_EMOTIONS) + " FROM ht"

SENTIMENT_FEATURES_SQL = "WITH " + _SENTIMENT + "SELECT * FROM sent"

SENTIMENT_IN_CONTEXT_SQL = (
    "WITH "
    + _TOKENS
    + f""",
items AS (
  SELECT vlog_id, string_agg(lower(line), chr(10) ORDER BY line_no) AS text
  FROM cl WHERE vlog_id IN (SELECT vlog_id FROM listed) GROUP BY vlog_id
),
found AS (
  SELECT vlog_id, unnest(list) AS item, generate_subscripts(list, 1) AS i
  FROM (SELECT vlog_id, regexp_extract_all(text, {_TOKEN_RE[:-1]}|[.?!]') AS list FROM items)
),
placed AS (
  SELECT *, item IN ('.', '?', '!') AS is_end,
         count(*) FILTER (WHERE item IN ('.', '?', '!')) OVER w AS sentence,
         count(*) FILTER (WHERE item NOT IN ('.', '?', '!')) OVER w AS pos
  FROM found WINDOW w AS (PARTITION BY vlog_id ORDER BY i)
),
negators AS (
  SELECT vlog_id, sentence, pos FROM placed
  WHERE item IN ('no', 'not', 'never', 'cannot') OR suffix(item, 'n''t') OR suffix(item, 'n’t')
),
polar AS (
  SELECT p.vlog_id, p.pos, bool_or(l.sentiment = 'positive') AS is_pos, bool_or(l.sentiment = 'negative') AS is_neg
  FROM placed p JOIN polarity_lexicon l ON l.word = p.item
  WHERE p.item NOT IN (SELECT word FROM stop) GROUP BY p.vlog_id, p.pos
),
turned AS (
  SELECT o.*, (SELECT count(*) % 2 = 1 FROM negators n JOIN placed s
               ON s.vlog_id = n.vlog_id AND s.pos = o.pos AND NOT s.is_end AND s.sentence = n.sentence
               WHERE n.vlog_id = o.vlog_id AND n.pos BETWEEN o.pos - 3 AND o.pos - 1) AS negated
  FROM polar o
),
agg AS (
  SELECT vlog_id, sum((CASE WHEN negated THEN is_neg ELSE is_pos END)::INT)::BIGINT AS num_pos,
         sum((CASE WHEN negated THEN is_pos ELSE is_neg END)::INT)::BIGINT AS num_neg,
         sum(negated::INT)::BIGINT AS n_negated
  FROM turned GROUP BY vlog_id
)
SELECT *, num_pos / (num_pos + num_neg) AS nPos_to_nPsNg FROM agg WHERE num_pos + num_neg > 0
"""
)

POLARITY_TOKEN_WEIGHTED_SQL = (
    "WITH "
    + _TOKENS
    + """,
pf AS (
  SELECT word, bool_or(sentiment = 'positive') AS is_pos, bool_or(sentiment = 'negative') AS is_neg
  FROM polarity_lexicon GROUP BY word
),
agg AS (
  SELECT vlog_id, sum(CASE WHEN is_pos THEN n ELSE 0 END)::BIGINT AS num_pos,
         sum(CASE WHEN is_neg THEN n ELSE 0 END)::BIGINT AS num_neg
  FROM wc JOIN pf USING (word) WHERE word NOT IN (SELECT word FROM stop) GROUP BY vlog_id
)
SELECT vlog_id, num_pos, num_neg, num_pos / (num_pos + num_neg) AS nPos_to_nPsNg
FROM agg WHERE num_pos + num_neg > 0
"""
)

VLOG_VALENCE_SQL = (
    "WITH "
    + _TOKENS
    + """,
sc AS (
  SELECT vlog_id,
         sum(CASE WHEN s.value IS NOT NULL AND wc.word NOT IN (SELECT word FROM stop) THEN n ELSE 0 END)::BIGINT AS n_scored,
         sum(CASE WHEN wc.word NOT IN (SELECT word FROM stop) THEN coalesce(s.value * n, 0) ELSE 0 END)::BIGINT AS valence_sum
  FROM wc LEFT JOIN score_lexicon s USING (word) GROUP BY vlog_id
)
SELECT vlog_id, n_scored, valence_sum, CASE WHEN n_scored > 0 THEN valence_sum / n_scored END AS valence_mean FROM sc
"""
)

LEXICON_COVERAGE_SQL = (
    "WITH "
    + _TOKENS
    + """,
f AS (
  SELECT wc.*, word IN (SELECT word FROM stop) AS is_stop,
         word IN (SELECT word FROM emotion_lexicon) AS in_e,
         word IN (SELECT word FROM polarity_lexicon) AS in_p
  FROM wc
),
agg AS (
  SELECT vlog_id,
         sum(CASE WHEN NOT is_stop THEN n ELSE 0 END)::BIGINT AS n_nonstop,
         sum(CASE WHEN NOT is_stop AND in_e THEN n ELSE 0 END)::BIGINT AS n_emotion,
         sum(CASE WHEN NOT is_stop AND in_p THEN n ELSE 0 END)::BIGINT AS n_polarity,
         sum(CASE WHEN NOT is_stop AND (in_e OR in_p) THEN n ELSE 0 END)::BIGINT AS n_any
  FROM f GROUP BY vlog_id
)
SELECT *, CASE WHEN n_nonstop > 0 THEN n_any / n_nonstop END AS share_any FROM agg
"""
)

LEXICON_WORD_USAGE_SQL = (
    "WITH "
    + _TOKENS
    + """,
lw AS (
  SELECT word, sum(e)::BIGINT AS n_emotion_rows, sum(p)::BIGINT AS n_polarity_rows FROM (
    SELECT word, 1 AS e, 0 AS p FROM emotion_lexicon UNION ALL SELECT word, 0, 1 FROM polarity_lexicon
  ) GROUP BY word
),
u AS (SELECT word, sum(n) AS n, count(*) AS n_vlogs FROM wc GROUP BY word)
SELECT lw.word, lw.word IN (SELECT word FROM stop) AS is_stop, coalesce(u.n, 0)::BIGINT AS n,
       coalesce(u.n_vlogs, 0)::BIGINT AS n_vlogs, n_emotion_rows, n_polarity_rows
FROM lw LEFT JOIN u USING (word)
"""
)

LOAD_VLOG_ENTITIES_SQL = "WITH " + _ENTITIES + "SELECT * FROM ent"

SPLIT_BY_LABEL_SQL = (
    "WITH "
    + _ENTITIES
    + "SELECT vlog_id, CASE WHEN Extr IS NOT NULL THEN 'train' ELSE 'score' END AS role FROM ent"
)

FEATURE_TABLE_SQL = "WITH " + _FEATURES + "SELECT * FROM ft"

HOURLY_DELIVERY_COUNTS_SQL = """
WITH r AS (
  SELECT date_trunc('hour', received_at) AS window_start, file_path, received_at,
         CASE WHEN suffix(file_path, '.txt')
              THEN left(string_split(file_path, '/')[-1], length(string_split(file_path, '/')[-1]) - 4) END AS vlog_id
  FROM transcript_lines
)
SELECT window_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT (file_path, received_at))::BIGINT AS n_deliveries,
       count(DISTINCT vlog_id)::BIGINT AS n_vlogs
FROM r GROUP BY window_start
"""

# Model features in feature order, and the five traits.
_FEATURE_NAMES = (
    ["gender", "time_speaking", "voice_rate", "pitch_mean", "pitch_sd", "energy_mean"]
    + ["turn_count", "gaze_share", "motion_level"]
    + ["sum_i", "prop_i", "sum_you", "prop_you", "prop_you_i", "prop_sw"]
    + _EMOTIONS
    + ["num_pos", "num_neg", "nPos_to_nPsNg", "prop_positive", "prop_negative"]
)
_TRAITS = ["Extr", "Agr", "Cons", "Emot", "Open"]

# Training rows with every feature as DOUBLE, null and NaN filled with 0, in long form.
_FILLED_TRAINING = (
    _FEATURES
    + """,
tr AS (
  SELECT vlog_id, Extr, Agr, Cons, Emot, Open, """
    + ", ".join(
        f"coalesce(CASE WHEN isnan({c}::DOUBLE) THEN 0 ELSE {c}::DOUBLE END, 0) AS {c}"
        for c in _FEATURE_NAMES
    )
    + """
  FROM ft WHERE Extr IS NOT NULL
),
flong AS (UNPIVOT (SELECT vlog_id, """
    + ", ".join(_FEATURE_NAMES)
    + """ FROM tr) ON """
    + ", ".join(_FEATURE_NAMES)
    + """ INTO NAME feature VALUE v),
tlong AS (UNPIVOT (SELECT vlog_id, Extr, Agr, Cons, Emot, Open FROM tr)
          ON Extr, Agr, Cons, Emot, Open INTO NAME target VALUE y)
"""
)

_DELIVERIES = """
d AS (
  SELECT file_path, received_at, line_no, count(*) AS copies, any_value(line) AS line
  FROM transcript_lines GROUP BY file_path, received_at, line_no
),
dv AS (
  SELECT file_path, received_at,
         CASE WHEN suffix(file_path, '.txt')
              THEN left(string_split(file_path, '/')[-1], length(string_split(file_path, '/')[-1]) - 4) END AS vlog_id,
         count(*)::BIGINT AS n_lines, sum(copies)::BIGINT AS n_rows, sum(length(line))::BIGINT AS n_chars,
         arg_min(line, line_no) AS first_line
  FROM d GROUP BY file_path, received_at
)
"""

TRANSCRIPT_QUARANTINE_SQL = (
    "WITH "
    + _DELIVERIES
    + "SELECT file_path, received_at, n_lines, n_rows, first_line FROM dv WHERE vlog_id IS NULL"
)

DELIVERY_MANIFEST_SQL = (
    "WITH "
    + _CURRENT
    + ","
    + _DELIVERIES
    + """
SELECT dv.file_path, dv.received_at, dv.vlog_id, n_lines, n_rows, n_chars,
       EXISTS (SELECT 1 FROM cur WHERE cur.vlog_id = dv.vlog_id AND cur.file_path = dv.file_path
               AND cur.received_at = dv.received_at) AS is_current
FROM dv
"""
)

REDELIVERED_TRANSCRIPTS_SQL = (
    "WITH "
    + _CURRENT
    + """,
dt AS (
  SELECT vlog_id, file_path, received_at,
         string_agg(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                    chr(10) ORDER BY line_no) AS text
  FROM tx GROUP BY vlog_id, file_path, received_at
)
SELECT vlog_id, count(*)::BIGINT AS n_deliveries, count(DISTINCT file_path)::BIGINT AS n_paths,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT text) > 1 AS text_changed
FROM dt GROUP BY vlog_id HAVING count(*) >= 2
"""
)

_CORPUS = (
    _CURRENT
    + """,
corpus AS (
  SELECT vlog_id, string_agg(line, chr(10) ORDER BY line_no) AS text, file_path, received_at,
         count(*)::BIGINT AS n_lines
  FROM cl GROUP BY vlog_id, file_path, received_at
)
"""
)

ORPHAN_TRANSCRIPTS_SQL = (
    "WITH "
    + _CORPUS
    + """
SELECT vlog_id, file_path, received_at, n_lines FROM corpus
WHERE vlog_id NOT IN (SELECT vlog_id FROM vlog_gender)
"""
)

VLOGS_WITHOUT_TRANSCRIPT_SQL = (
    "WITH "
    + _CORPUS
    + """
SELECT vlog_id, vlog_id IN (SELECT vlog_id FROM impression_scores WHERE Extr IS NOT NULL) AS labelled
FROM listed WHERE vlog_id NOT IN (SELECT vlog_id FROM corpus)
"""
)

DUPLICATE_TRANSCRIPTS_SQL = (
    "WITH "
    + _CORPUS
    + """
SELECT list(vlog_id ORDER BY vlog_id) AS vlog_ids, count(*)::BIGINT AS n_vlogs, length(text)::BIGINT AS n_chars
FROM corpus GROUP BY text HAVING count(*) >= 2
"""
)

ENTITY_VALIDATION_SQL = (
    "WITH "
    + _CORPUS
    + ","
    + _DELIVERIES
    + """,
g AS (SELECT DISTINCT vlog_id, gender FROM vlog_gender),
s AS (SELECT DISTINCT * FROM impression_scores),
a AS (SELECT DISTINCT * FROM av_features)
SELECT * FROM (VALUES
  ('gender_repeated_rows', (SELECT count(*) FROM vlog_gender) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vlog_gender))),
  ('scores_repeated_rows', (SELECT count(*) FROM impression_scores) - (SELECT count(*) FROM s)),
  ('av_repeated_rows', (SELECT count(*) FROM av_features) - (SELECT count(*) FROM a)),
  ('gender_null', (SELECT count(*) FROM g WHERE gender IS NULL)),
  ('gender_not_male_female', (SELECT count(*) FROM g WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female'))),
  ('scores_unlisted', (SELECT count(DISTINCT vlog_id) FROM impression_scores WHERE vlog_id NOT IN (SELECT vlog_id FROM g))),
  ('scores_null_value', (SELECT count(*) FROM s WHERE Extr IS NULL OR Agr IS NULL OR Cons IS NULL OR Emot IS NULL OR Open IS NULL)),
  ('scores_out_of_range', (SELECT count(*) FROM s WHERE Extr NOT BETWEEN 1 AND 7 OR Agr NOT BETWEEN 1 AND 7
                            OR Cons NOT BETWEEN 1 AND 7 OR Emot NOT BETWEEN 1 AND 7 OR Open NOT BETWEEN 1 AND 7)),
  ('av_nan', (SELECT count(*) FROM a WHERE isnan(time_speaking) OR isnan(voice_rate) OR isnan(pitch_mean)
              OR isnan(pitch_sd) OR isnan(energy_mean) OR isnan(turn_count) OR isnan(gaze_share) OR isnan(motion_level))),
  ('transcripts_unlisted', (SELECT count(*) FROM corpus WHERE vlog_id NOT IN (SELECT vlog_id FROM g))),
  ('listed_without_transcript', (SELECT count(*) FROM listed WHERE vlog_id NOT IN (SELECT vlog_id FROM corpus))),
  ('repeated_deliveries', (SELECT count(*) FROM dv WHERE n_rows > n_lines))
) t("check", n)
"""
)

TRANSCRIPT_LENGTH_HISTOGRAM_SQL = (
    "WITH "
    + _LEXICAL
    + """
SELECT (100 * floor(n_tokens / 100))::BIGINT AS bucket, count(*)::BIGINT AS n_vlogs, sum(n_tokens)::BIGINT AS n_tokens
FROM lexf GROUP BY 1
"""
)

SPEECH_RATE_SQL = (
    "WITH "
    + _LEXICAL
    + """,
av AS (SELECT DISTINCT vlog_id, CASE WHEN isnan(time_speaking) THEN NULL ELSE time_speaking END AS time_speaking FROM av_features)
SELECT vlog_id, n_tokens, time_speaking,
       CASE WHEN time_speaking > 0 THEN n_tokens / (time_speaking / 60) END AS words_per_minute
FROM lexf LEFT JOIN av USING (vlog_id)
"""
)

PRONOUN_USAGE_BY_GENDER_SQL = (
    "WITH "
    + _FEATURES
    + """
SELECT gender, count(*)::BIGINT AS n_vlogs, avg(prop_i) AS mean_prop_i, avg(prop_you) AS mean_prop_you,
       avg(prop_you_i) AS mean_prop_you_i, avg(prop_sw) AS mean_prop_sw
FROM ft WHERE prop_i IS NOT NULL GROUP BY gender
"""
)

SENTIMENT_BY_GENDER_SQL = (
    "WITH "
    + _FEATURES
    + """
SELECT gender, feature, count(v)::BIGINT AS n, avg(v) AS mean
FROM (UNPIVOT (SELECT gender, """
    + ", ".join(_EMOTIONS)
    + """, prop_positive, prop_negative FROM ft)
      ON """
    + ", ".join(_EMOTIONS)
    + """, prop_positive, prop_negative INTO NAME feature VALUE v)
GROUP BY gender, feature
"""
)

TRAIT_SUMMARY_BY_GENDER_SQL = (
    "WITH "
    + _ENTITIES
    + """
SELECT gender, trait, count(v)::BIGINT AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev
FROM (UNPIVOT (SELECT gender, Extr, Agr, Cons, Emot, Open FROM ent) ON Extr, Agr, Cons, Emot, Open
      INTO NAME trait VALUE v)
GROUP BY gender, trait
"""
)

TRAIT_CORRELATIONS_SQL = (
    "WITH "
    + _ENTITIES
    + """,
pairs AS (
"""
    + "\n  UNION ALL ".join(
        f"SELECT '{a}' AS a, '{b}' AS b, {a} AS x, {b} AS y FROM ent WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for a in _TRAITS
        for b in _TRAITS
        if a != b
    )
    + """
)
SELECT a, b, count(*)::BIGINT AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS r
FROM pairs GROUP BY a, b
"""
)

CORRELATION_MATRIX_SQL = (
    "WITH "
    + _FILLED_TRAINING
    + """
SELECT p.feature AS x, q.feature AS y,
       CASE WHEN stddev_samp(p.v) = 0 OR stddev_samp(q.v) = 0 THEN NULL ELSE corr(p.v, q.v) END AS r,
       count(*)::BIGINT AS n
FROM flong p JOIN flong q ON p.vlog_id = q.vlog_id AND p.feature <> q.feature
GROUP BY p.feature, q.feature
"""
)

FEATURE_TARGET_CORRELATIONS_SQL = (
    "WITH "
    + _FILLED_TRAINING
    + """
SELECT t.target, f.feature,
       CASE WHEN count(*) < 2 OR stddev_samp(f.v) = 0 OR stddev_samp(t.y) = 0 THEN NULL ELSE corr(f.v, t.y) END AS r,
       count(*)::BIGINT AS n
FROM tlong t JOIN flong f USING (vlog_id)
GROUP BY t.target, f.feature
"""
)

SINGLE_FEATURE_REGRESSIONS_SQL = (
    "WITH "
    + _FILLED_TRAINING
    + """
SELECT t.target, f.feature, count(*)::BIGINT AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(f.v) = 0 THEN NULL ELSE regr_slope(t.y, f.v) END AS slope,
       CASE WHEN count(*) < 2 OR stddev_samp(f.v) = 0 THEN NULL ELSE regr_intercept(t.y, f.v) END AS intercept,
       CASE WHEN count(*) < 2 OR stddev_samp(f.v) = 0 THEN NULL ELSE regr_r2(t.y, f.v) END AS r2
FROM tlong t JOIN flong f USING (vlog_id)
GROUP BY t.target, f.feature
"""
)

GROUPED_TREND_SQL = (
    "WITH "
    + _FEATURES
    + ",\npairs AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, gender, {x}::DOUBLE AS xv, {y}::DOUBLE AS yv FROM ft "
        f"WHERE Extr IS NOT NULL AND {x} IS NOT NULL AND {y} IS NOT NULL"
        for x, y in [("prop_sw", "Extr"), ("anger", "Open"), ("time_speaking", "Cons"), ("nPos_to_nPsNg", "Agr")]
    )
    + """
)
SELECT x, y, gender, count(*)::BIGINT AS n,
       CASE WHEN count(*) < 2 OR var_pop(xv) = 0 THEN NULL ELSE regr_slope(yv, xv) END AS slope,
       CASE WHEN count(*) < 2 OR var_pop(xv) = 0 THEN NULL ELSE regr_intercept(yv, xv) END AS intercept,
       CASE WHEN count(*) < 2 OR var_pop(xv) = 0 THEN NULL ELSE regr_r2(yv, xv) END AS r2
FROM pairs GROUP BY x, y, gender
"""
)

WORD_TRAIT_CORRELATION_SQL = (
    "WITH "
    + _TOKENS
    + ","
    + _ENTITIES
    + """,
fw AS (
  SELECT word FROM wc WHERE word NOT IN (SELECT word FROM stop) GROUP BY word HAVING sum(n) >= 370
),
tp AS (SELECT vlog_id, word, n / sum(n) OVER (PARTITION BY vlog_id) AS share FROM wc),
tv AS (
  UNPIVOT (SELECT vlog_id, Extr, Agr, Cons, Emot, Open FROM ent WHERE vlog_id IN (SELECT vlog_id FROM wc))
  ON Extr, Agr, Cons, Emot, Open INTO NAME target VALUE y
),
grid AS (
  SELECT fw.word, tv.target, tv.y, coalesce(tp.share, 0) AS share
  FROM fw JOIN tv ON true LEFT JOIN tp ON tp.word = fw.word AND tp.vlog_id = tv.vlog_id
)
SELECT word, target, count(*)::BIGINT AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(share) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE corr(share, y) END AS r
FROM grid GROUP BY word, target
"""
)

TOP_CORPUS_WORDS_SQL = (
    "WITH "
    + _TOKENS
    + """
SELECT word, n_est, (row_number() OVER (ORDER BY n_est DESC, word))::INTEGER AS rank FROM (
  SELECT word, sum(n)::DOUBLE AS n_est FROM wc WHERE word NOT IN (SELECT word FROM stop)
  GROUP BY word ORDER BY n_est DESC, word LIMIT 100
)
"""
)

CURRENT_WORD_TOTALS_SQL = (
    "WITH " + _TOKENS + "SELECT word, sum(n)::BIGINT AS n, count(*)::BIGINT AS n_vlogs FROM wc GROUP BY word"
)

_PROFILE_COLUMNS = ["gender", *_TRAITS, *_FEATURE_NAMES[1:]]

FEATURE_PROFILE_SQL = (
    "WITH "
    + _FEATURES
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", count({c})::BIGINT AS n, (count(*) - count({c}))::BIGINT AS n_null,
       avg({c}::DOUBLE) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM ft"""
        for c in _PROFILE_COLUMNS
    )
)
