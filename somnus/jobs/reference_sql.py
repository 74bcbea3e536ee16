"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each constant is a standalone query over views named after the input tables
(``train_series``, ``test_series``, ``train_events``, ``candidate_events``).
They are written the direct way: whole-recording windows, plain frames and
range joins, which is exactly what the Spark jobs avoid at scale, so they are
an independent check of the results. Timestamps are returned as naive UTC
times; DuckDB casts round, so values are truncated before casting.
"""

from __future__ import annotations

_TS = "(try_strptime({c}, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC')"


def _parts(c: str) -> str:
    return (
        f"(year({c}) - 2000)::TINYINT AS year, month({c})::TINYINT AS month, "
        f"day({c})::TINYINT AS day, hour({c})::TINYINT AS hour"
    )


def _prepared(table: str) -> str:
    return f"""prepared AS (
  SELECT *, {_parts('timestamp')} FROM (
    SELECT DISTINCT series_id, step, {_TS.format(c='timestamp')} AS timestamp,
      trunc(anglez)::SMALLINT AS anglez, trunc(enmo * 1000::FLOAT)::INTEGER AS enmo
    FROM {table}))"""


_ANNOTATIONS = f"""annotations AS (
  SELECT series_id, night, event, step, ts AS timestamp, {_parts('ts')} FROM (
    SELECT series_id, night, event, step, {_TS.format(c='timestamp')} AS ts,
      row_number() OVER (PARTITION BY series_id, night, event
        ORDER BY step IS NULL, step, timestamp IS NULL, timestamp) AS rn
    FROM (SELECT series_id, night, lower(trim(event)) AS event, step, timestamp FROM train_events)
    WHERE event IN ('onset', 'wakeup'))
  WHERE rn = 1)"""

_VALIDATION = """validation AS (
  SELECT series_id,
    count(*) FILTER (WHERE event = 'onset') AS onset_counts,
    count(*) FILTER (WHERE event = 'wakeup') AS wakeup_counts,
    count(*) FILTER (WHERE event = 'onset') = count(*) FILTER (WHERE event = 'wakeup') AS balanced,
    count(*) FILTER (WHERE event = 'onset') = count(*) FILTER (WHERE event = 'wakeup')
      AND bool_or(step IS NOT NULL AND timestamp IS NOT NULL) AS usable
  FROM annotations GROUP BY series_id)"""

_CLEAN = """clean AS (
  SELECT a.* FROM annotations a JOIN validation v USING (series_id) WHERE v.balanced)"""

_USABLE = """usable AS (
  SELECT series_id FROM validation WHERE usable
    AND series_id IN (SELECT series_id FROM train_series))"""

_INTERVALS = """intervals AS (
  SELECT o.series_id, o.k::INTEGER AS interval, o.step AS onset, w.step AS wakeup FROM
    (SELECT series_id, step, row_number() OVER (PARTITION BY series_id ORDER BY step) AS k
       FROM clean WHERE event = 'onset' AND step IS NOT NULL) o
  JOIN
    (SELECT series_id, step, row_number() OVER (PARTITION BY series_id ORDER BY step) AS k
       FROM clean WHERE event = 'wakeup' AND step IS NOT NULL) w
  USING (series_id, k))"""

_LABELS = """labels AS (
  SELECT p.series_id, p.step, p.hour, EXISTS (
    SELECT 1 FROM intervals i WHERE i.series_id = p.series_id AND p.step BETWEEN i.onset AND i.wakeup
  ) AS asleep
  FROM prepared p WHERE p.series_id IN (SELECT series_id FROM usable))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _frame(m: int) -> str:
    w = 12 * m
    return f"(PARTITION BY series_id ORDER BY step ROWS BETWEEN {w // 2} PRECEDING AND {(w - 1) // 2} FOLLOWING)"


def _feature_columns(minutes=(5, 30, 120, 480), compact=False) -> list[str]:
    cols = []
    for m in minutes:
        fr = _frame(m)
        cols += [
            f"trunc(abs(avg(enmo) OVER {fr}))::INTEGER AS enmo_{m}m_mean",
            f"(max(enmo) OVER {fr})::INTEGER AS enmo_{m}m_max",
        ]
        if compact and m != minutes[0]:
            continue
        for v in ("enmo", "anglez"):
            cols += [
                f"trunc(10 * avg({v}_1v) OVER {fr})::BIGINT AS {v}_1v_{m}m_mean",
                f"(10 * max({v}_1v) OVER {fr})::BIGINT AS {v}_1v_{m}m_max",
            ]
    return cols


_VARIED = """varied AS (
  SELECT *,
    abs(enmo - lag(enmo) OVER (PARTITION BY series_id ORDER BY step))::INTEGER AS enmo_1v,
    abs(anglez - lag(anglez) OVER (PARTITION BY series_id ORDER BY step))::INTEGER AS anglez_1v
  FROM {source})"""

_FULL_ORDER = [
    f"{n}"
    for m in (5, 30, 120, 480)
    for n in (
        f"enmo_{m}m_mean",
        f"enmo_{m}m_max",
        f"enmo_1v_{m}m_mean",
        f"enmo_1v_{m}m_max",
        f"anglez_1v_{m}m_mean",
        f"anglez_1v_{m}m_max",
    )
]

_STANDIN = """scores AS (
  SELECT series_id, step,
    CASE WHEN m IS NULL THEN 0.0 ELSE (20 - least(20, m)) / 20.0 END AS probability,
    CASE WHEN m IS NULL THEN 0 WHEN (20 - least(20, m)) * 2 > 20 THEN 1 ELSE 0 END::TINYINT AS prediction
  FROM (SELECT series_id, step, trunc(abs(avg(enmo) OVER (PARTITION BY series_id ORDER BY step
          ROWS BETWEEN 30 PRECEDING AND 29 FOLLOWING)))::INTEGER AS m FROM prepared)),
transitions AS (
  SELECT series_id, step, CASE WHEN prediction = 1 THEN 'onset' ELSE 'wakeup' END AS event FROM (
    SELECT *, lag(prediction) OVER (PARTITION BY series_id ORDER BY step) AS prev FROM scores)
  WHERE prev IS NOT NULL AND prediction <> prev),
periods AS (
  SELECT series_id, step AS onset, nxt AS wakeup FROM (
    SELECT *, lead(step) OVER (PARTITION BY series_id ORDER BY step) AS nxt FROM transitions)
  WHERE event = 'onset' AND nxt IS NOT NULL AND nxt - step >= 360),
scored AS (
  SELECT p.series_id, p.onset, p.wakeup, avg(s.probability) AS score
  FROM periods p JOIN scores s ON s.series_id = p.series_id AND s.step BETWEEN p.onset AND p.wakeup
  GROUP BY p.series_id, p.onset, p.wakeup),
events AS (
  SELECT (row_number() OVER (ORDER BY series_id, step) - 1)::BIGINT AS row_id, series_id, step, event, score
  FROM (SELECT series_id, onset AS step, 'onset' AS event, score FROM scored
        UNION ALL SELECT series_id, wakeup, 'wakeup', score FROM scored))"""

_TRAIN = _prepared("train_series")
_TEST = _prepared("test_series")

PREPARED_TRAIN_SAMPLES = _with(_TRAIN) + "SELECT * FROM prepared"
PREPARED_TEST_SAMPLES = _with(_TEST) + "SELECT * FROM prepared"
PREPARED_ANNOTATIONS = _with(_ANNOTATIONS) + "SELECT * FROM annotations"
ANNOTATION_KIND_COUNTS = _with(_ANNOTATIONS, _VALIDATION) + (
    "SELECT series_id, onset_counts, wakeup_counts FROM validation"
)
COUNT_MISMATCH_SERIES = ANNOTATION_KIND_COUNTS + " WHERE onset_counts <> wakeup_counts"
ANNOTATION_VALIDATION = _with(_ANNOTATIONS, _VALIDATION) + "SELECT * FROM validation"
CLEAN_ANNOTATIONS = _with(_ANNOTATIONS, _VALIDATION, _CLEAN) + "SELECT * FROM clean"
USABLE_SERIES = _with(_ANNOTATIONS, _VALIDATION, _USABLE) + "SELECT * FROM usable"
ANNOTATION_ORPHANS = """
SELECT series_id, side, rows FROM (
  SELECT coalesce(a.series_id, s.series_id) AS series_id,
    CASE WHEN s.series_id IS NULL THEN 'annotations_only' ELSE 'samples_only' END AS side,
    coalesce(a.n, s.n)::BIGINT AS rows
  FROM (SELECT series_id, count(*) AS n FROM train_events GROUP BY 1) a
  FULL JOIN (SELECT series_id, count(*) AS n FROM train_series GROUP BY 1) s USING (series_id)
  WHERE a.series_id IS NULL OR s.series_id IS NULL)"""
COMPLETE_NIGHTS = _with(_ANNOTATIONS) + """
SELECT a.* FROM annotations a JOIN (
  SELECT series_id, night FROM annotations GROUP BY series_id, night
  HAVING count(*) FILTER (WHERE event = 'onset') = 1 AND count(*) FILTER (WHERE event = 'wakeup') = 1
    AND count(*) FILTER (WHERE step IS NULL) = 0
    AND max(step) FILTER (WHERE event = 'onset') < max(step) FILTER (WHERE event = 'wakeup')
) USING (series_id, night)"""
UNWORN_NIGHTS = _with(_ANNOTATIONS) + """
SELECT series_id, count(*) AS nights,
  count(*) FILTER (WHERE steps = 0) AS null_nights,
  count(*) FILTER (WHERE nulls > 0 AND steps > 0) AS half_null_nights
FROM (SELECT series_id, night, count(step) AS steps, count(*) FILTER (WHERE step IS NULL) AS nulls
      FROM annotations GROUP BY 1, 2) GROUP BY series_id"""
ANNOTATION_STEP_MISMATCH = _with(_TRAIN, _ANNOTATIONS) + """
SELECT a.series_id, a.night, a.event, a.step,
  CASE WHEN p.step IS NULL THEN 'no_sample' ELSE 'time_differs' END AS problem
FROM annotations a LEFT JOIN prepared p ON p.series_id = a.series_id AND p.step = a.step
WHERE a.step IS NOT NULL AND (p.step IS NULL OR a.timestamp IS NULL OR p.timestamp IS NULL
  OR a.timestamp <> p.timestamp)"""
SLEEP_INTERVALS = _with(_ANNOTATIONS, _VALIDATION, _CLEAN, _INTERVALS) + "SELECT * FROM intervals"
INTERVAL_DURATIONS = _with(_ANNOTATIONS, _VALIDATION, _CLEAN, _INTERVALS) + """
SELECT i.series_id, i.interval, i.onset, i.wakeup,
  (SELECT min(c.timestamp) FROM clean c WHERE c.series_id = i.series_id AND c.event = 'onset'
     AND c.step = i.onset) AS onset_time,
  (i.wakeup - i.onset) * 5.0 / 60.0 AS minutes
FROM intervals i"""
SAMPLE_LABELS = _with(_TRAIN, _ANNOTATIONS, _VALIDATION, _CLEAN, _USABLE, _INTERVALS, _LABELS) + (
    "SELECT series_id, step, asleep FROM labels"
)
LABEL_BALANCE = _with(_TRAIN, _ANNOTATIONS, _VALIDATION, _CLEAN, _USABLE, _INTERVALS, _LABELS) + """
SELECT series_id, count(*) AS samples, count(*) FILTER (WHERE asleep) AS asleep_samples,
  (count(*) FILTER (WHERE asleep))::DOUBLE / count(*) AS asleep_share FROM labels GROUP BY series_id"""
ASLEEP_SHARE_BY_HOUR = _with(_TRAIN, _ANNOTATIONS, _VALIDATION, _CLEAN, _USABLE, _INTERVALS, _LABELS) + """
SELECT hour, count(*) AS samples, count(*) FILTER (WHERE asleep) AS asleep_samples,
  (count(*) FILTER (WHERE asleep))::DOUBLE / count(*) AS share FROM labels GROUP BY hour"""
ATTACHED_ANNOTATIONS = _with(_TRAIN, _ANNOTATIONS) + """
SELECT p.series_id, p.step, p.timestamp, p.anglez, p.enmo, a.event
FROM prepared p LEFT JOIN (SELECT series_id, step, event FROM annotations WHERE step IS NOT NULL) a
  ON a.series_id = p.series_id AND a.step = p.step"""
ANNOTATED_DAY_SAMPLES = _with(_TRAIN, _ANNOTATIONS, _VALIDATION, _CLEAN) + """
SELECT p.* FROM prepared p WHERE EXISTS (
  SELECT 1 FROM clean c WHERE c.series_id = p.series_id AND c.timestamp IS NOT NULL
    AND c.timestamp::DATE = p.timestamp::DATE)"""

_TRAIN_FEATURES = (
    _with(_TRAIN, _ANNOTATIONS, _VALIDATION, _VARIED.format(source="(SELECT * FROM prepared WHERE series_id NOT IN (SELECT series_id FROM validation WHERE NOT balanced))"))
    + "SELECT series_id, step, timestamp, hour, "
    + ", ".join(_feature_columns())
    + " FROM varied"
)
TRAIN_FEATURE_BANK = (
    "SELECT series_id, step, timestamp, hour, " + ", ".join(_FULL_ORDER) + " FROM (" + _TRAIN_FEATURES + ")"
)
TEST_FEATURE_BANK = (
    "SELECT series_id, step, timestamp, hour, "
    + ", ".join(_FULL_ORDER)
    + " FROM ("
    + _with(_TEST, _VARIED.format(source="prepared"))
    + "SELECT series_id, step, timestamp, hour, "
    + ", ".join(_feature_columns())
    + " FROM varied)"
)
COMPACT_FEATURE_BANK = (
    _with(_TRAIN, _ANNOTATIONS, _VALIDATION, _VARIED.format(source="(SELECT * FROM prepared WHERE series_id NOT IN (SELECT series_id FROM validation WHERE NOT balanced))"))
    + "SELECT series_id, step, timestamp, hour, anglez, enmo, "
    + ", ".join(c for c in _feature_columns() if "_1v_" not in c)
    + ", "
    + ", ".join(c for c in _feature_columns((5,)) if "_1v_" in c)
    + " FROM varied"
)
ROLLING_MOTION_MEAN = (
    _with(_TRAIN)
    + "SELECT series_id, step, "
    + ", ".join(c for c in _feature_columns() if c.endswith("m_mean") and "_1v_" not in c)
    + " FROM prepared"
)
ROLLING_MOTION_MAX = (
    _with(_TRAIN)
    + "SELECT series_id, step, "
    + ", ".join(c for c in _feature_columns() if c.endswith("m_max") and "_1v_" not in c)
    + " FROM prepared"
)
MOTION_VARIATION_FEATURES = (
    _with(_TRAIN, _VARIED.format(source="prepared"))
    + "SELECT series_id, step, enmo_1v, "
    + ", ".join(c for c in _feature_columns() if "enmo_1v_" in c)
    + " FROM varied"
)
ANGLE_VARIATION_FEATURES = (
    _with(_TRAIN, _VARIED.format(source="prepared"))
    + "SELECT series_id, step, anglez_1v, "
    + ", ".join(c for c in _feature_columns() if "anglez_1v_" in c)
    + " FROM varied"
)

_STANDIN_ALL = _with(_TRAIN, _STANDIN)
STANDIN_SCORES = _STANDIN_ALL + "SELECT series_id, step, probability, prediction FROM scores"
STANDIN_TRANSITIONS = _STANDIN_ALL + "SELECT * FROM transitions"
STANDIN_TRANSITION_BOUNDS = _STANDIN_ALL + """
SELECT series_id,
  min(step) FILTER (WHERE event = 'onset') AS first_onset, max(step) FILTER (WHERE event = 'onset') AS last_onset,
  min(step) FILTER (WHERE event = 'wakeup') AS first_wakeup, max(step) FILTER (WHERE event = 'wakeup') AS last_wakeup
FROM transitions GROUP BY series_id"""
STANDIN_PERIODS = _STANDIN_ALL + "SELECT * FROM periods"
STANDIN_SCORED_PERIODS = _STANDIN_ALL + "SELECT * FROM scored"
STANDIN_EVENTS = _STANDIN_ALL + "SELECT * FROM events"
STANDIN_SLEEP_SUMMARY = _STANDIN_ALL + """
SELECT d.series_id, coalesce(count(s.onset), 0)::BIGINT AS periods,
  coalesce(sum(s.wakeup - s.onset), 0)::BIGINT AS sleep_steps,
  coalesce(sum(s.wakeup - s.onset), 0) * 5.0 / 3600.0 AS sleep_hours, avg(s.score) AS mean_score
FROM (SELECT DISTINCT series_id FROM prepared) d LEFT JOIN scored s USING (series_id)
GROUP BY d.series_id"""

_SCALED = ", ".join(
    f"CASE WHEN sd_{f} IS NOT NULL AND sd_{f} <> 0 THEN {f} / sd_{f} ELSE {f} END::FLOAT AS {f}" for f in _FULL_ORDER
)
_SDS = ", ".join(f"stddev_samp({f}) AS sd_{f}" for f in _FULL_ORDER)
PER_SERIES_SCALED_FEATURES = (
    "WITH f AS (" + TRAIN_FEATURE_BANK + "), s AS (SELECT series_id, " + _SDS + " FROM f GROUP BY series_id) "
    + "SELECT series_id, step, timestamp, hour, " + _SCALED + " FROM f JOIN s USING (series_id)"
)
GLOBAL_SCALED_FEATURES = (
    "WITH f AS (" + TEST_FEATURE_BANK + "), s AS (SELECT " + _SDS + " FROM f) "
    + "SELECT series_id, step, timestamp, hour, " + _SCALED + " FROM f, s"
)
GLOBAL_FEATURE_DEVIATIONS = (
    "WITH f AS (" + TEST_FEATURE_BANK + ") "
    + " UNION ALL ".join(f"SELECT '{f}' AS feature, stddev_samp({f}) AS std FROM f" for f in _FULL_ORDER)
)
_USABLE_FEATURES = (
    "WITH f AS (" + TRAIN_FEATURE_BANK + "), u AS (" + _with(_ANNOTATIONS, _VALIDATION, _USABLE)
    + "SELECT * FROM usable) "
)
_MOMENTS = " UNION ALL ".join(
    "SELECT {by}'%s' AS feature, count(%s) AS samples, avg(%s) AS mean, stddev_samp(%s) AS std FROM {rows}{group}" % ((f,) * 4) for f in _FULL_ORDER
)
FEATURE_DRIFT = (
    _USABLE_FEATURES + ", t AS (" + TEST_FEATURE_BANK + "), k AS (SELECT * FROM f WHERE series_id IN (SELECT series_id FROM u)), "
    + "own AS (" + _MOMENTS.format(by="series_id, ", rows="t", group=" GROUP BY series_id") + "), usual AS (" + _MOMENTS.format(by="", rows="k", group="") + ") "
    + """SELECT series_id, feature, own.samples, own.mean, own.std, usual.mean AS train_mean, usual.std AS train_std,
(own.mean - usual.mean) / nullif(usual.std, 0) AS mean_shift, own.std / nullif(usual.std, 0) AS std_ratio FROM own JOIN usual USING (feature)"""
)
STRIDED_TRAINING_ROWS = (
    _USABLE_FEATURES
    + "SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY step) - 1 AS k "
    + "FROM f WHERE series_id IN (SELECT series_id FROM u)) WHERE k % 60 = 0"
)
GLOBALLY_STRIDED_ROWS = (
    _USABLE_FEATURES
    + "SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (ORDER BY series_id, step) - 1 AS k "
    + "FROM f WHERE series_id IN (SELECT series_id FROM u)) WHERE k % 60 = 0"
)
HASH_SAMPLE_ROWS = _with(_TRAIN, _ANNOTATIONS, _VALIDATION, _USABLE) + """
SELECT * FROM prepared WHERE series_id IN (SELECT series_id FROM usable)
ORDER BY md5('42:' || series_id || ':' || step::VARCHAR) LIMIT 1000000"""

_COMPACT_ORDER = [
    *[f"enmo_{m}m_{s}" for m in (5, 30, 120, 480) for s in ("mean", "max")],
    "enmo_1v_5m_mean", "enmo_1v_5m_max", "anglez_1v_5m_mean", "anglez_1v_5m_max",
]
_LABEL_INTERVALS = "iv AS (" + _with(_ANNOTATIONS, _VALIDATION, _CLEAN, _INTERVALS) + "SELECT * FROM intervals)"
_ASLEEP = (
    "EXISTS (SELECT 1 FROM iv WHERE iv.series_id = r.series_id AND r.step BETWEEN iv.onset AND iv.wakeup) AS asleep"
)


def _scaled_per_series(rows_sql: str, features: list[str]) -> str:
    """Rows of ``rows_sql`` with each feature divided by its per-series deviation, plus labels."""
    sds = ", ".join(f"stddev_samp({f}) AS sd_{f}" for f in features)
    scaled = ", ".join(
        f"CASE WHEN sd_{f} IS NOT NULL AND sd_{f} <> 0 THEN {f} / sd_{f} ELSE {f} END::FLOAT AS {f}"
        for f in features
    )
    return (
        "WITH r AS (" + rows_sql + "), s AS (SELECT series_id, " + sds + " FROM r GROUP BY series_id), "
        + _LABEL_INTERVALS
        + " SELECT series_id, step, timestamp, hour, " + scaled + ", " + _ASLEEP
        + " FROM r JOIN s USING (series_id)"
    )


FOREST_TRAINING_SET = _scaled_per_series(STRIDED_TRAINING_ROWS, _FULL_ORDER)
SAMPLED_TRAINING_SET = _scaled_per_series(
    "SELECT c.series_id, c.step, c.timestamp, c.hour, " + ", ".join(f"c.{f}" for f in _COMPACT_ORDER)
    + " FROM (" + COMPACT_FEATURE_BANK + ") c JOIN (" + HASH_SAMPLE_ROWS + ") h USING (series_id, step)",
    _COMPACT_ORDER,
)
INSPECTION_EXTRACT = (
    "WITH c AS (" + COMPACT_FEATURE_BANK + "), a AS (" + _with(_ANNOTATIONS)
    + "SELECT series_id, step, event FROM annotations WHERE step IS NOT NULL), u AS ("
    + _with(_ANNOTATIONS, _VALIDATION, _USABLE) + "SELECT series_id FROM usable) "
    + "SELECT series_id, step, timestamp, event, " + ", ".join(_COMPACT_ORDER) + " FROM ("
    + "SELECT c.*, a.event, row_number() OVER (PARTITION BY c.series_id, a.event IS NULL ORDER BY c.step) - 1 AS k "
    + "FROM c LEFT JOIN a ON a.series_id = c.series_id AND a.step = c.step "
    + "WHERE c.series_id IN (SELECT series_id FROM u)) WHERE event IS NOT NULL OR k % 10 = 0"
)

SERIES_PROFILE = _with(_TRAIN) + """
SELECT series_id, r.rows, count(*) AS samples, min(step) AS first_step, max(step) AS last_step,
  arg_min(timestamp, step) AS first_time, arg_max(timestamp, step) AS last_time,
  count(*) FILTER (WHERE anglez IS NULL) AS null_anglez, count(*) FILTER (WHERE enmo IS NULL) AS null_enmo,
  count(*) / 17280.0 AS days
FROM prepared JOIN (SELECT series_id, count(*) AS rows FROM train_series GROUP BY 1) r USING (series_id)
GROUP BY series_id, r.rows"""
STEP_REGULARITY = _with(_TRAIN) + """
SELECT series_id, count(*) AS samples,
  count(*) FILTER (WHERE step - prev_step > 1) AS gaps,
  (max(step) - min(step) + 1 - count(*))::BIGINT AS missing_steps,
  count(*) FILTER (WHERE prev_step IS NOT NULL AND (timestamp IS NULL OR prev_ts IS NULL
    OR epoch(timestamp) - epoch(prev_ts) <> 5 * (step - prev_step))) AS time_mismatches,
  any_value(r.rows) - count(*) AS repeated_rows
FROM (SELECT *, lag(step) OVER w AS prev_step, lag(timestamp) OVER w AS prev_ts FROM prepared
      WINDOW w AS (PARTITION BY series_id ORDER BY step))
JOIN (SELECT series_id, count(*) AS rows FROM train_series GROUP BY 1) r USING (series_id)
GROUP BY series_id"""
OFFSET_CHANGES = """
SELECT series_id, step, prev AS old_offset, off AS new_offset FROM (
  SELECT series_id, step, off, lag(off) OVER (PARTITION BY series_id ORDER BY step) AS prev
  FROM (SELECT DISTINCT series_id, step, right(timestamp, 5) AS off FROM train_series))
WHERE prev IS NOT NULL AND off <> prev"""
DUPLICATE_SAMPLES = """
SELECT series_id, repeated_rows, conflicting_keys FROM (
  SELECT r.series_id, r.n - d.n AS repeated_rows, d.conflicts AS conflicting_keys FROM
    (SELECT series_id, count(*) AS n FROM train_series GROUP BY 1) r JOIN
    (SELECT series_id, sum(v) AS n, count(*) FILTER (WHERE v > 1) AS conflicts FROM
       (SELECT series_id, step, count(*) AS v FROM (SELECT DISTINCT * FROM train_series) GROUP BY 1, 2)
     GROUP BY 1) d USING (series_id))
WHERE repeated_rows > 0 OR conflicting_keys > 0"""
_CHECKED = """checked AS (
  SELECT row_id, submission_id, series_id, step, event, score,
    CASE WHEN l.last IS NULL THEN 'unknown_series'
         WHEN event IS NULL OR event NOT IN ('onset', 'wakeup') THEN 'bad_event'
         WHEN score IS NULL THEN 'null_score'
         WHEN score < 0 OR score > 1 THEN 'score_range'
         WHEN step < 0 OR step > l.last THEN 'step_range' END AS reason
  FROM (SELECT DISTINCT * FROM candidate_events) c
  LEFT JOIN (SELECT series_id, max(step) AS last FROM train_series GROUP BY 1) l USING (series_id))"""
SUBMISSION_CHECKS = _with(_CHECKED) + "SELECT row_id, submission_id, reason IS NULL AS ok, reason FROM checked"
NEAREST_TRUTH = _with(_ANNOTATIONS, _VALIDATION, _CLEAN, _CHECKED) + """
SELECT row_id, submission_id, series_id, event, step, distance, distance < 360 AS within_360 FROM (
  SELECT c.row_id, c.submission_id, c.series_id, c.event, c.step,
    (SELECT min(abs(c.step - t.step)) FROM clean t WHERE t.series_id = c.series_id AND t.event = c.event
       AND t.step IS NOT NULL)::BIGINT AS distance
  FROM checked c WHERE c.reason IS NULL)"""
SCORE_CALIBRATION = "WITH n AS (" + NEAREST_TRUTH + """)
SELECT submission_id, least(9, floor(c.score * 10))::INTEGER AS bucket, count(*) AS detections,
  count(*) FILTER (WHERE within_360) AS matched,
  (count(*) FILTER (WHERE within_360))::DOUBLE / count(*) AS match_rate
FROM n JOIN (SELECT DISTINCT row_id, score FROM candidate_events) c USING (row_id)
GROUP BY 1, 2"""

NONWEAR_PERIODS = _with(_prepared("train_series")) + """
SELECT series_id, min(step) AS first_step, max(step) AS last_step, count(*) AS samples, anglez FROM (
  SELECT *, sum(starts) OVER (PARTITION BY series_id ORDER BY step) AS run FROM (
    SELECT *, CASE WHEN enmo = 0 AND lag(enmo) OVER w = 0 AND lag(anglez) OVER w = anglez THEN 0 ELSE 1 END AS starts
    FROM prepared WHERE enmo IS NOT NULL AND anglez IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY step)))
WHERE enmo = 0 GROUP BY series_id, run, anglez HAVING count(*) >= 360"""
ANNOTATED_DAY_TRAINING_SET = _with(_ANNOTATIONS, _VALIDATION, _CLEAN, "rows AS (" + FOREST_TRAINING_SET + ")") + """
SELECT * FROM rows r WHERE EXISTS (
  SELECT 1 FROM clean c WHERE c.series_id = r.series_id AND c.timestamp::DATE = r.timestamp::DATE)"""
_NIGHT_DETECTION = """(SELECT c.step FROM checked c WHERE c.reason IS NULL AND c.submission_id = n.submission_id
    AND c.series_id = n.series_id AND c.event = '{0}' AND abs(c.step - n.annotated_{0}) <= 8640
    ORDER BY abs(c.step - n.annotated_{0}), c.step LIMIT 1)"""
DETECTED_AND_ANNOTATED_NIGHTS = _with(_ANNOTATIONS, _CHECKED) + f"""
SELECT submission_id, series_id, night, annotated_onset, detected_onset, detected_onset - annotated_onset AS onset_difference,
  annotated_wakeup, detected_wakeup, detected_wakeup - annotated_wakeup AS wakeup_difference FROM (
  SELECT n.*, {_NIGHT_DETECTION.format('onset')} AS detected_onset, {_NIGHT_DETECTION.format('wakeup')} AS detected_wakeup FROM (
    SELECT submission_id, series_id, night, max(step) FILTER (WHERE event = 'onset') AS annotated_onset,
      max(step) FILTER (WHERE event = 'wakeup') AS annotated_wakeup
    FROM annotations, (SELECT DISTINCT submission_id FROM candidate_events) GROUP BY 1, 2, 3) n)"""
REST_ACTIVITY_RHYTHM = _with(_prepared("train_series"), "nonwear AS (" + NONWEAR_PERIODS + ")", """
hourly AS (
  SELECT series_id, floor(epoch(timestamp) / 3600)::BIGINT AS h, avg(enmo) AS x FROM prepared p
  WHERE enmo IS NOT NULL AND timestamp IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM nonwear n WHERE n.series_id = p.series_id AND p.step BETWEEN n.first_step AND n.last_step)
  GROUP BY 1, 2),
overall AS (SELECT series_id, count(*) AS hours, avg(x) AS mean, nullif(var_pop(x), 0) AS spread FROM hourly GROUP BY 1),
changes AS (
  SELECT a.series_id, avg((a.x - b.x) ** 2) AS change FROM hourly a
  JOIN hourly b ON a.series_id = b.series_id AND a.h = b.h + 1 GROUP BY 1),
average AS (
  SELECT *, count(*) OVER (PARTITION BY series_id) AS size FROM (
    SELECT series_id, (h % 24)::INT AS hour, avg(x) AS x FROM hourly GROUP BY 1, 2)),
spans AS (
  SELECT a.series_id, a.hour, a.x, avg(b.x) FILTER (WHERE (b.hour - a.hour + 24) % 24 < 10) AS ten,
    avg(b.x) FILTER (WHERE (b.hour - a.hour + 24) % 24 < 5) AS five
  FROM average a JOIN average b ON a.series_id = b.series_id WHERE a.size = 24 GROUP BY 1, 2, 3),
days AS (
  SELECT series_id, avg((s.x - o.mean) ** 2) AS between_hours, max(ten) AS m10, min(five) AS l5,
    list(hour ORDER BY ten DESC, hour)[1] AS m10_hour, list(hour ORDER BY five, hour)[1] AS l5_hour
  FROM spans s JOIN overall o USING (series_id) GROUP BY 1)""") + """
SELECT series_id, coalesce(hours, 0) AS hours, change / spread AS intradaily_variability,
  between_hours / spread AS interdaily_stability, m10, m10_hour, l5, l5_hour, (m10 - l5) / nullif(m10 + l5, 0) AS relative_amplitude
FROM (SELECT DISTINCT series_id FROM prepared) LEFT JOIN overall USING (series_id)
LEFT JOIN changes USING (series_id) LEFT JOIN days USING (series_id)"""

# Query name -> reference SQL.
_BY_QUERY = {
    "prepare_train_series": PREPARED_TRAIN_SAMPLES,
    "prepare_test_series": PREPARED_TEST_SAMPLES,
    "prepare_annotations": PREPARED_ANNOTATIONS,
    "annotation_kind_counts": ANNOTATION_KIND_COUNTS,
    "count_mismatch_series": COUNT_MISMATCH_SERIES,
    "validate_annotations": ANNOTATION_VALIDATION,
    "clean_annotations": CLEAN_ANNOTATIONS,
    "usable_series": USABLE_SERIES,
    "annotation_orphans": ANNOTATION_ORPHANS,
    "drop_incomplete_nights": COMPLETE_NIGHTS,
    "unworn_night_report": UNWORN_NIGHTS,
    "annotation_step_mismatch": ANNOTATION_STEP_MISMATCH,
    "sleep_intervals": SLEEP_INTERVALS,
    "nightly_sleep_durations": INTERVAL_DURATIONS,
    "label_samples": SAMPLE_LABELS,
    "label_balance_by_series": LABEL_BALANCE,
    "asleep_share_by_hour": ASLEEP_SHARE_BY_HOUR,
    "attach_annotations": ATTACHED_ANNOTATIONS,
    "annotated_day_samples": ANNOTATED_DAY_SAMPLES,
    "train_feature_bank": TRAIN_FEATURE_BANK,
    "test_feature_bank": TEST_FEATURE_BANK,
    "compact_feature_bank": COMPACT_FEATURE_BANK,
    "rolling_motion_mean": ROLLING_MOTION_MEAN,
    "rolling_motion_max": ROLLING_MOTION_MAX,
    "motion_variation_features": MOTION_VARIATION_FEATURES,
    "angle_variation_features": ANGLE_VARIATION_FEATURES,
    "rule_based_sleep_scores": STANDIN_SCORES,
    "predicted_transitions": STANDIN_TRANSITIONS,
    "predicted_transition_bounds": STANDIN_TRANSITION_BOUNDS,
    "complete_sleep_periods": STANDIN_PERIODS,
    "scored_sleep_periods": STANDIN_SCORED_PERIODS,
    "decode_sleep_events": STANDIN_EVENTS,
    "export_detected_events_csv": STANDIN_EVENTS,
    "predicted_sleep_summary": STANDIN_SLEEP_SUMMARY,
    "per_series_feature_scaling": PER_SERIES_SCALED_FEATURES,
    "global_feature_scaling": GLOBAL_SCALED_FEATURES,
    "approx_global_feature_std": GLOBAL_FEATURE_DEVIATIONS,
    "stride_training_rows": STRIDED_TRAINING_ROWS,
    "stride_sample_global": GLOBALLY_STRIDED_ROWS,
    "hash_sample_rows": HASH_SAMPLE_ROWS,
    "forest_training_set": FOREST_TRAINING_SET,
    "sampled_training_set": SAMPLED_TRAINING_SET,
    "inspection_extract": INSPECTION_EXTRACT,
    "series_profile": SERIES_PROFILE,
    "step_regularity_audit": STEP_REGULARITY,
    "timestamp_offset_changes": OFFSET_CHANGES,
    "duplicate_sample_report": DUPLICATE_SAMPLES,
    "validate_submissions": SUBMISSION_CHECKS,
    "nearest_truth_distance": NEAREST_TRUTH,
    "candidate_score_calibration": SCORE_CALIBRATION,
    "nonwear_periods": NONWEAR_PERIODS,
    "rest_activity_rhythm": REST_ACTIVITY_RHYTHM,
    "annotated_day_training_set": ANNOTATED_DAY_TRAINING_SET,
    "detected_vs_annotated_nights": DETECTED_AND_ANNOTATED_NIGHTS,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return dict(_BY_QUERY)
