"""Tests for partitioned writes that skip the pre-write sort."""

from peerprice.plans.ingest import validate_listings
from peerprice.session import unsorted_writes
from tests.support import listing, write_rows
from tests.write_plans import watched_writes

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_validation_uses_concurrent_file_writers_instead_of_sorting(spark, tmp_path):
    source = write_rows(
        tmp_path / "source.parquet", [listing(n, price=n % 2) for n in range(6)]
    )
    with watched_writes(
        lambda df: int(df.sparkSession.conf.get(MAX_FILE_WRITERS_KEY))
    ) as writer_limits:
        valid_df, quarantined_df = validate_listings(spark, source, str(tmp_path))
    assert len(writer_limits) == 1 and writer_limits[0] > 2
    assert (
        valid_df.count(),
        quarantined_df.count(),
        spark.conf.get(MAX_FILE_WRITERS_KEY, None),
    ) == (3, 3, None)


def test_writer_limit_stays_set_until_last_overlapping_write_ends(spark):
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert int(spark.conf.get(MAX_FILE_WRITERS_KEY)) > 0
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
