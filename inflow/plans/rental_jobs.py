"""Jobs over the rental source table and its loaded target, read from a
folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflow.config import feed_spec
from inflow.functions.payload import decode_json_payload
from inflow.operators.as_of import versions_as_of
from inflow.operators.dedupe import RECORD_KEY, latest_versions
from inflow.operators.incremental import incremental_tie_safe
from inflow.operators.partitioning import spread
from inflow.operators.versions import target_audit, version_history
from inflow.sources.catalog import read_table

RENTAL_KEY = "rental_id"
RENTAL_CURSOR = "last_update"


def run_incremental_tie_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rental rows to append to the loaded target, late rows at the mark included."""
    return incremental_tie_safe(
        read_table(spark, tables_dir, "rental_rows"), read_table(spark, tables_dir, "rental_loaded"), RENTAL_CURSOR, RENTAL_KEY
    )


def run_current_rental_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per rental from loaded versions and the source."""
    return latest_versions(
        read_table(spark, tables_dir, "rental_loaded"), read_table(spark, tables_dir, "rental_rows"), RENTAL_KEY, RENTAL_CURSOR
    )


# Reference SQL (DuckDB dialect) for the two jobs.

INCREMENTAL_TIE_SAFE_SQL = """
SELECT s.* FROM rental_rows s WHERE s.last_update > (SELECT max(last_update) FROM rental_loaded)
UNION ALL
SELECT s.* FROM rental_rows s WHERE s.last_update = (SELECT max(last_update) FROM rental_loaded)
  AND NOT EXISTS (SELECT 1 FROM rental_loaded t WHERE t.rental_id = s.rental_id AND t.last_update = s.last_update)
"""

CURRENT_RENTAL_STATE_SQL = """
WITH u AS (SELECT *, 0 AS from_source FROM (SELECT DISTINCT * FROM rental_loaded)
           UNION ALL SELECT *, 1 FROM rental_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY rental_id
                                   ORDER BY last_update IS NOT NULL DESC, last_update DESC, from_source DESC) AS rn
      FROM u)
SELECT rental_id, rental_date, inventory_id, film_id, customer_id, return_date, staff_id, store_id, amount, last_update
FROM r WHERE rn = 1
"""


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows held more than once in a table, with their number of copies: what
    a rerun of an append-only load leaves behind. Grouping on every column is
    a partial aggregate, so copies collapse map-side before the shuffle."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def run_target_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rental versions the loaded target holds more than once."""
    return duplicate_rows(read_table(spark, tables_dir, "rental_loaded"))


TARGET_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM rental_loaded GROUP BY ALL HAVING count(*) > 1
"""


def run_rental_target_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals that the loaded target lacks, holds in an old version only, or holds without a source row."""
    return target_audit(
        read_table(spark, tables_dir, "rental_rows"), read_table(spark, tables_dir, "rental_loaded"), RENTAL_KEY, RENTAL_CURSOR
    )


RENTAL_TARGET_AUDIT_SQL = """
WITH m AS (SELECT max(last_update) AS mark FROM rental_loaded),
held AS (SELECT rental_id, true AS same FROM (SELECT * FROM rental_rows INTERSECT SELECT * FROM rental_loaded))
SELECT coalesce(s.rental_id, t.rental_id) AS rental_id,
       CASE WHEN t.rental_id IS NULL THEN 'missing' WHEN s.rental_id IS NULL THEN 'deleted' ELSE 'stale' END AS issue,
       s.last_update AS source_last_update,
       s.rental_id IS NOT NULL AND (mark IS NULL OR coalesce(s.last_update > mark, false)) AS next_run_loads
FROM rental_rows s FULL JOIN (SELECT DISTINCT rental_id FROM rental_loaded) t ON s.rental_id = t.rental_id
     LEFT JOIN held h ON h.rental_id = s.rental_id, m
WHERE h.same IS NULL
"""


def run_rental_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every rental, with the time at which the next one replaced it."""
    return version_history(
        read_table(spark, tables_dir, "rental_loaded"), read_table(spark, tables_dir, "rental_rows"), RENTAL_KEY, RENTAL_CURSOR
    )


RENTAL_VERSION_HISTORY_SQL = """
WITH v AS (SELECT * FROM rental_loaded UNION SELECT * FROM rental_rows),
n AS (SELECT v.*, (SELECT min(w.last_update) FROM v w WHERE w.rental_id = v.rental_id
                   AND (v.last_update IS NULL OR w.last_update > v.last_update)) AS valid_to FROM v)
SELECT *, valid_to IS NULL AS is_current FROM n
"""


def run_events_with_rental_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store event that names a rental, with that rental as it stood when the event happened.

    Each log position counts once. The rental's versions are those that loads left in
    the target and the one in the source; their times have no zone and are read as UTC.
    """
    spec = feed_spec(read_table(spark, tables_dir, "feed_specs"), "store_events")
    decoded = decode_json_payload(spread(read_table(spark, tables_dir, "broker_records")), spec.schema, carry=RECORD_KEY)
    events = decoded.where("rental_id IS NOT NULL AND event_ts IS NOT NULL").select(*RECORD_KEY, "event_id", "event_ts", "rental_id").distinct()
    versions = read_table(spark, tables_dir, "rental_loaded").unionByName(read_table(spark, tables_dir, "rental_rows")).distinct()
    utc = F.to_timestamp(F.concat(F.col("last_update").cast("string"), F.lit("Z")))
    found = versions_as_of(events, versions.withColumn("since", utc), RENTAL_KEY, "event_ts", "since")
    return found.select(*events.columns, *(f"version.{c}" for c in ("rental_date", "return_date", "amount", "last_update")))


EVENTS_WITH_RENTAL_VERSION_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset",
                  CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS v FROM broker_records),
o AS (SELECT topic, "partition", "offset", CASE WHEN json_type(v) = 'OBJECT' THEN v END AS o FROM r),
e AS (SELECT topic, "partition", "offset",
             CASE WHEN json_type(o, '$.event_id') = 'VARCHAR' THEN o ->> '$.event_id' END AS event_id,
             CASE WHEN json_type(o, '$.event_ts') = 'VARCHAR' THEN
                  CASE WHEN regexp_matches(o ->> '$.event_ts', '([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$')
                       THEN TRY_CAST(o ->> '$.event_ts' AS TIMESTAMPTZ)
                       ELSE TRY_CAST(o ->> '$.event_ts' AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS event_ts,
             CASE WHEN json_type(o, '$.rental_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(o ->> '$.rental_id' AS BIGINT) END AS rental_id
      FROM o),
v AS (SELECT * FROM rental_loaded UNION SELECT * FROM rental_rows),
j AS (SELECT e.*, v.rental_date, v.return_date, v.amount, v.last_update,
             rank() OVER (PARTITION BY e.topic, e."partition", e."offset" ORDER BY v.last_update DESC NULLS LAST) AS place
      FROM e LEFT JOIN v ON v.rental_id = e.rental_id AND coalesce(v.last_update AT TIME ZONE 'UTC' <= e.event_ts, true)
      WHERE e.rental_id IS NOT NULL AND e.event_ts IS NOT NULL)
SELECT * EXCLUDE (place) FROM j WHERE place = 1
"""
