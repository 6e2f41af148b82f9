"""Build and persist the training table from labelled day files."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from flowwarden.operators.cleaning import clean_flows, cleaning_funnel
from flowwarden.schema import DEFAULT_TAXONOMY, Taxonomy
from flowwarden.sources.day_files import read_day_files
from flowwarden.sources.tables import read_flows_parquet, write_flows_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationResult:
    """The training table as read back from storage, with row counts for each cleaning rule."""

    table: DataFrame
    row_count: int
    funnel: list[Row]


def prepare_training_table(
    spark: SparkSession,
    flows: DataFrame | str,
    path: str,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    keep: Iterable[str] = (),
) -> PreparationResult:
    """Clean labelled flows from a DataFrame or a directory of day files and write them as Parquet.

    The table at ``path`` is overwritten. The cleaning funnel is computed first, so a day file with
    an invalid header fails the job before the existing table is touched. Include ``id`` in ``keep``
    if the table needs a reproducible train/test split.
    """
    raw_flows = read_day_files(spark, flows) if isinstance(flows, str) else flows
    funnel = cleaning_funnel(raw_flows, taxonomy).collect()
    for step in funnel:
        log.info("Rule %d, %s: %d rows in, %d removed, %d kept", *step)
    write_flows_parquet(clean_flows(raw_flows, taxonomy, keep), path)
    table = read_flows_parquet(spark, path)
    row_count = table.count()
    log.info("Stored %d rows of %d columns in %s", row_count, len(table.columns), path)
    return PreparationResult(table, row_count, funnel)
