"""Streaming jobs that maintain trusted data: landed snapshots, entity tables, and slip-to-billing links."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, octet_length, sha2, struct

from wattledger.functions import alias_columns
from wattledger.operators.joins import skew_aware_join, aggregate_per_node
from wattledger.operators.normalize import KEYLESS_ID, Entity
from wattledger.operators.sets import union_all
from wattledger.plans.instruments import get_slip_billing_links
from wattledger.schemas import LONG, TEXT, TIME, schema
from wattledger.session import materialize
from wattledger.sinks.landing import LandingArea
from wattledger.sinks.upserts import UpsertTable
from wattledger.sources.entities import BANK_SLIPS
from wattledger.streaming.runner import (
    stream_latest_versions,
    run_available_batches,
    deduplicate_stream,
    get_record_key_columns,
)

_DOWNLOAD_VALIDATION_SCHEMA = schema(
    (LONG, "download_id size_bytes"), (TEXT, "sha256 reason"), (TIME, "fetched_at")
)
_UNMATCHED_SLIPS_SCHEMA = schema((TEXT, "source"), (LONG, "bank_slip_id"))
_SLIP = [*BANK_SLIPS.required, "status", "due_date", "amount"]
_CLAIM = ["billing_id", "parents"]


@dataclass(frozen=True)
class MaintainedTable:
    """The valid and rejected rows of an incrementally maintained table."""

    rows: DataFrame
    rejected: DataFrame


def land_downloads(downloads: DataFrame, output_dir: str) -> MaintainedTable:
    """Land valid downloads, deduplicated by content, and return per-file download statistics and rejected downloads."""
    spark = downloads.sparkSession
    landing = LandingArea(spark, output_dir)
    validation_table = UpsertTable(
        spark,
        f"{output_dir}/current/downloads",
        _DOWNLOAD_VALIDATION_SCHEMA,
        ["download_id"],
    )
    run_available_batches(
        downloads,
        output_dir,
        "landing",
        lambda batch, batch_id: validation_table.upsert(landing.land(batch), batch_id),
    )

    is_valid = col("reason").isNull()
    download_stats = (
        validation_table.read()
        .filter(is_valid)
        .groupBy("sha256")
        .agg(
            *alias_columns(
                downloads=count("*"),
                first_fetched_at=F.min("fetched_at"),
                last_fetched_at=F.max("fetched_at"),
            )
        )
    )
    stored_files = landing.read().select(
        *alias_columns(
            sha256=sha2("content", 256),
            size_bytes=octet_length("content").cast("bigint"),
        )
    )
    return MaintainedTable(
        stored_files.join(download_stats, "sha256"),
        validation_table.read().filter(~is_valid),
    )


def maintain_entity(
    entity: Entity, raw_stream: DataFrame, output_dir: str
) -> MaintainedTable:
    """Incrementally update an entity's trusted table so that it matches a full load of all rows seen so far.

    A key whose latest version lacks a required value is quarantined until a complete version supersedes it.
    """
    latest_versions = stream_latest_versions(entity, raw_stream)
    path = f"{output_dir}/current/{entity.name}"
    table = UpsertTable(
        latest_versions.sparkSession,
        path,
        latest_versions.schema,
        get_record_key_columns(entity),
    )
    run_available_batches(latest_versions, output_dir, entity.name, table.upsert)
    rows = table.read().drop(KEYLESS_ID)
    is_complete = entity.table.is_complete()
    return MaintainedTable(rows.filter(is_complete), rows.filter(~is_complete))


def link_slips(raw_slips: DataFrame, edges: DataFrame, output_dir: str) -> DataFrame:
    """Link each slip to the highest billing ID that claims it, regardless of the order slips and cleaned edges arrive.

    A stream-stream outer join needs a watermark and cannot retract a link when a higher billing ID or a newer slip
    version arrives. Instead, a slip shares one row of keyed state with the claims on the node derived from its ID, so
    the stream emits the link directly. Only unmatched slips, whose latest version has a ``source`` other than that
    node, need table lookups. A batch that affects none of them reads no earlier claims or links, whatever its size.
    """
    spark = raw_slips.sparkSession
    current_dir = f"{output_dir}/current"
    nodes = _stream_slip_nodes(raw_slips, edges)
    claim_columns = [col("node").alias("source"), *_CLAIM]
    link_columns = [*_SLIP, *_CLAIM]
    claims_table = UpsertTable(
        spark,
        f"{current_dir}/node_claims",
        nodes.select(claim_columns).schema,
        ["source"],
        "source",
    )
    links_table = UpsertTable(
        spark,
        f"{current_dir}/slip_links",
        nodes.select(link_columns).schema,
        BANK_SLIPS.key,
        "bank_slip_id",
    )
    # Every node a slip has referenced other than its own. Stale entries only relink the slip to the same billing.
    unmatched_table = UpsertTable(
        spark,
        f"{current_dir}/stray_slips",
        _UNMATCHED_SLIPS_SCHEMA,
        _UNMATCHED_SLIPS_SCHEMA.names,
        "source",
    )

    def upsert_links(batch, batch_id):
        batch = materialize(batch, "slip-nodes")
        new_claims = batch.filter("parents > 0").select(claim_columns)
        slips = batch.dropna(subset="bank_slip_id")
        new_unmatched = slips.filter("NOT source <=> node").select(_SLIP)
        claims_table.upsert(new_claims, batch_id)
        unmatched_table.upsert(new_unmatched.dropna(subset="source"), batch_id)
        keys_to_relink = unmatched_table.read(before=batch_id, only=new_claims).join(
            slips, "bank_slip_id", "left_anti"
        )
        existing_unmatched = links_table.read(
            before=batch_id, only=keys_to_relink
        ).select(_SLIP)
        affected_slips = materialize(
            new_unmatched.union(existing_unmatched), "touched-strays"
        )
        resolved_links = skew_aware_join(
            affected_slips,
            claims_table.read(before=batch_id + 1, only=affected_slips),
            ["source"],
        )
        links_table.upsert(
            slips.filter("source = node")
            .select(link_columns)
            .unionByName(resolved_links),
            batch_id,
        )

    run_available_batches(nodes, output_dir, "slip_links", upsert_links)
    linked_slips = (
        links_table.read().filter(BANK_SLIPS.table.is_complete()).fillna({"parents": 0})
    )
    return linked_slips.select("bank_slip_id", *_CLAIM, "status", "due_date", "amount")


def _stream_slip_nodes(raw_slips: DataFrame, edges: DataFrame) -> DataFrame:
    """Stream each ``node`` with its aggregated claims and the latest version of the slip whose ID it is derived from."""
    version = struct(*BANK_SLIPS.tie_breakers(_SLIP), "bank_slip_id")
    slip_node = concat(lit("boleto#"), col("bank_slip_id").cast("string"))
    slips = (
        BANK_SLIPS.clean(raw_slips)
        .dropna(subset="bank_slip_id")
        .select(*alias_columns(node=slip_node, slip=version))
    )
    claims = deduplicate_stream(get_slip_billing_links(edges)).withColumnRenamed(
        "source", "node"
    )
    aggregations = alias_columns(
        slip=F.max("slip"), billing_id=F.max("billing_id"), parents=count("billing_id")
    )
    return aggregate_per_node(union_all([slips, claims]), "node", *aggregations).select(
        "node", "slip.*", *_CLAIM
    )
