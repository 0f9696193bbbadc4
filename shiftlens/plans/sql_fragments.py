"""Shared DuckDB SQL pieces for the reference queries that test the jobs.

The tables are registered as views under their own names. Each fragment is
one common table expression, composed into whole queries next to each job.
"""

TRAIN = "tr AS (SELECT DISTINCT * FROM train_profiles)"
TEST = "te AS (SELECT DISTINCT * FROM test_profiles)"
STUDENTS = ("st AS (SELECT student_id, 'train' AS split, application_year FROM tr "
            "UNION ALL SELECT student_id, 'test', application_year FROM te)")
LATEST = ("latest AS (SELECT DISTINCT run, split, student_id, fold, pred, written_at FROM "
          "(SELECT * FROM run_predictions QUALIFY written_at = max(written_at) OVER (PARTITION BY run)))")
WEIGHTS = """cnt AS (SELECT application_year, count(*) FILTER (WHERE split = 'train') AS n_tr,
                     count(*) FILTER (WHERE split = 'test') AS n_te FROM st GROUP BY 1),
raw AS (SELECT application_year, n_tr,
        coalesce((n_te / (SELECT sum(n_te) FROM cnt)) / (n_tr / (SELECT sum(n_tr) FROM cnt)), 0) AS raw
        FROM cnt WHERE n_tr > 0),
cw AS (SELECT application_year, raw / (SELECT sum(n_tr * raw) / sum(n_tr) FROM raw) AS weight FROM raw)"""
BASE = f"WITH {TRAIN}, {TEST}, {STUDENTS}, {WEIGHTS}"
BASE_STORE = f"{BASE}, {LATEST}"


def clip_sql(x: str, lo: float = 0, hi: float = 100) -> str:
    return f"(CASE WHEN {x} < {lo} THEN {float(lo)} WHEN {x} > {hi} THEN {float(hi)} ELSE {x} END)"
