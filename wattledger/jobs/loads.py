"""Full and incremental loads of the trusted entity tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from wattledger.functions import all_not_null
from wattledger.operators.joins import null_safe_semi_join, null_safe_anti_join
from wattledger.operators.normalize import Entity
from wattledger.plans import tables
from wattledger.plans.glossary import with_column_comments
from wattledger.plans.instruments import split_nodes
from wattledger.session import materialize
from wattledger.sinks.editions import Edition
from wattledger.sinks.tables import TableChanges, Table, TableSpec
from wattledger.sources.entities import EDGES


def get_trusted_table(edition: Edition, spec: TableSpec) -> Table:
    """Return the trusted-layer table for a spec."""
    return Table(edition, "trusted", with_column_comments(spec))


def get_entity_table(edition: Edition, entity: Entity) -> Table:
    """Return the trusted table for a source entity. The edges table also holds the type and id of both nodes."""
    return get_trusted_table(
        edition, tables.PARSED_EDGES if entity is EDGES else entity.table
    )


def prepare_entity_rows(entity: Entity, versions_df: DataFrame) -> DataFrame:
    """Return the candidate rows for an entity's table, which accepts or quarantines each one."""
    candidates_df = entity.load_candidates(versions_df)
    return split_nodes(candidates_df) if entity is EDGES else candidates_df


def prepare_full_load_rows(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Like ``prepare_entity_rows`` for a full raw table, in a compact form that the table finalizes after its shuffle."""
    return entity.sift_candidates(raw_df)


def load_entity(
    entity: Entity, raw_df: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite an entity's trusted table with the cleaned, deduplicated raw rows, and read it back."""
    return get_entity_table(Edition(raw_df.sparkSession, output_dir), entity).replace(
        prepare_full_load_rows(entity, raw_df), strict
    )


def merge_increment(
    entity: Entity, increment_df: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert new raw rows into an entity's trusted table, publish it, and read it back."""
    edition = Edition(increment_df.sparkSession, output_dir)
    stage_increment(edition, entity, increment_df, strict)
    edition.publish()
    return get_entity_table(edition, entity).read()


def stage_increment(
    edition: Edition, entity: Entity, increment_df: DataFrame, strict: bool = False
) -> TableChanges:
    """Stage an upsert of new raw rows into an entity's table, and return the records that actually changed.

    Only keys in the increment are deduplicated again, and only partitions that gain or lose a row are rewritten.
    Quarantined rows are included in the deduplication, so a late-arriving older version cannot restore a rejected key.
    The merge is idempotent and its result matches a full load.
    """
    table = get_entity_table(edition, entity)
    has_key = all_not_null(entity.key)
    incoming_df = materialize(
        table.spec.conform(
            prepare_entity_rows(entity, entity.clean_compactly(increment_df))
        ),
        "increment",
    )
    matched_df = null_safe_semi_join(
        table.read_with_rejected(), incoming_df.filter(has_key).select(*entity.key)
    )
    matched_df = materialize(matched_df, "challenged")
    latest_df = prepare_entity_rows(
        entity, matched_df.union(incoming_df.filter(has_key)).selectExpr(*entity.kinds)
    )
    null_key_df = incoming_df.filter(~has_key).exceptAll(
        table.quarantine().filter(~has_key).drop("missing")
    )
    return table.stage_change(
        matched_df, latest_df.unionByName(null_key_df), entity.key, strict
    )


def build_change_log(
    table: Table, changes: TableChanges, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key accepted before or after the changes, with its ``action`` and ``old`` and ``new`` values.

    Only changed rows go through the full outer join.
    """
    values = struct(*columns)
    old = col("old")
    new = col("new")
    before_df, after_df = (
        df.filter(table.spec.is_complete()).select(*key, values.alias(name))
        for name, df in (("old", changes.removed), ("new", changes.added))
    )
    unchanged_df = null_safe_anti_join(table.read(), after_df.select(*key)).select(
        *key, values.alias("old"), values.alias("new")
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "removed")
        .when(old == new, "unchanged")
    )
    return (
        before_df.join(after_df, list(key), "full")
        .union(unchanged_df)
        .withColumn("action", action.otherwise("updated"))
    )
