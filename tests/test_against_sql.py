"""Each job with a reference SQL statement gives the same rows as DuckDB running it."""

import os

import pytest

from seqdex.plans import increment_jobs, index_jobs, landing_jobs, search_jobs, sequence_jobs
from tests.compare import assert_same, duck, rows_of, sql_rows

MODULES = [index_jobs, increment_jobs, search_jobs, landing_jobs, sequence_jobs]


def _cases():
    for mod in MODULES:
        for name in sorted(vars(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield pytest.param(mod, name[: -len("_SQL")].lower(), getattr(mod, name), id=name[:-4].lower())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job,sql", list(_cases()))
def test_job_matches_sql(spark, data_root, scale, mod, job, sql):
    data_dir = os.path.join(data_root, scale)
    df = getattr(mod, job)(spark, data_dir)
    con = duck(data_dir)
    assert df.columns == [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert_same(rows_of(df), sql_rows(con, sql), f"{job} at {scale}")


DATE_HEAVY = ["normalize_dates", "build_season_index", "misfiled_rows_report", "month_windows",
              "backfill_months", "filter_since_date", "batch_search", "with_headline"]


@pytest.mark.parametrize("job", DATE_HEAVY)
def test_results_do_not_depend_on_session_zone_or_ansi(spark, data_root, job):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    other.conf.set("spark.sql.ansi.enabled", "false")
    other.conf.set("spark.sql.shuffle.partitions", "200")
    data_dir = os.path.join(data_root, "sf0.01")
    mod = next(m for m in MODULES if hasattr(m, job))
    got = rows_of(getattr(mod, job)(other, data_dir))
    expected = sql_rows(duck(data_dir), getattr(mod, f"{job.upper()}_SQL"))
    assert_same(got, expected, f"{job} in another session")
