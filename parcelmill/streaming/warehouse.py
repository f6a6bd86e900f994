"""Incrementally load new CSV files into a target's star schema and reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sha2,
    struct,
    to_json,
)

from parcelmill import schemas
from parcelmill.operators.calendar import DateRange
from parcelmill.operators.dimensions import list_aliases
from parcelmill.operators.joins import skewed_join
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.plans.warehouse import gold, loading, star
from parcelmill.plans.warehouse.places import with_fact_row_count
from parcelmill.plans.warehouse.refresh import check_target
from parcelmill.plans.warehouse.reports import REPORTS
from parcelmill.sources.catalog import LoadError, Target
from parcelmill.sources.workspace import checkpoint
from parcelmill.streaming.exports import IncrementalCleaning
from parcelmill.streaming.keys import KeySet
from parcelmill.streaming.tables import KeyedTable

_ID_COLUMN = "shipment_id"
_MEMBERS_SCHEMA = schemas.build_schema(
    entry=schemas.STRING,
    model=schemas.STRING,
    member=schemas.STRING,
    uses=schemas.LONG,
    earlier_uses=schemas.LONG,
)


class IncrementalWarehouseJob(IncrementalCleaning):
    """Builds the same warehouse as a full refresh over all files, reading each file only once.

    Reference counts detect when a dimension member is added or removed. A batch recomputes dimension
    keys only for the shipments it changes and those whose place gains or loses a matching location.
    Silver, quarantine and the fact table are published as views over the job's tables.
    """

    def __init__(
        self,
        csv_dir: str,
        target: Target,
        rules: CleaningRules = STANDARD_RULES,
        calendar: DateRange = star.REPORTING_YEAR,
    ):
        if target.gold.is_stored(star.FACT):
            raise ValueError(f"{target.prefix} was built in full; use a new target.")
        super().__init__(target.spark, csv_dir, f"{target.path}/incremental", rules)
        self.target = target
        self.calendar = calendar
        self.members = KeyedTable(
            self.spark, f"{self.folder}/members", _MEMBERS_SCHEMA, ["entry"]
        )
        self.fact = KeyedTable(
            self.spark, f"{self.folder}/fact", schemas.FACT, [_ID_COLUMN]
        )

    def after_merge(self, written_df: DataFrame, batch_id: int) -> None:
        replaced_df = self.silver.read(
            before=batch_id, only=KeySet(written_df, _ID_COLUMN)
        )
        ref_counts_df = self._count_uses(written_df, replaced_df, batch_id)
        changed_members_df = ref_counts_df.filter(
            (col("uses") > 0) != (col("earlier_uses") > 0)
        )
        changed_dims = {
            row.model for row in changed_members_df.select("model").distinct().collect()
        }
        self._store_dimensions(changed_dims)

        affected_df = written_df
        if star.LOCATION in changed_dims and batch_id:
            ids_df = written_df.select(_ID_COLUMN).union(
                self._rematched(changed_members_df, batch_id)
            )
            affected_df = checkpoint(
                self.silver.read(batch_id + 1, only=KeySet(ids_df, _ID_COLUMN)),
                "affected",
            )
        dims = gold.read_models(self.target, star.DIMENSIONS)
        self.fact.write(batch_id, star.fact_shipments(affected_df, dims))
        self._publish()

    def catch_up(self) -> None:
        super().catch_up()
        if not self.target.gold.has(star.FACT):
            self._store_dimensions(set())
            self._publish()

    def verify(self) -> DataFrame:
        """Reconcile the fact table with Silver, raising on a mismatch; store and return all checks."""
        silver_df = self.result()
        expected = with_fact_row_count(silver_df).agg(
            coalesce(F.sum("fact_rows"), lit(0)),
            F.sum(expr("fact_rows * shipping_cost")),
        )
        actual = self.target.gold.table(star.FACT).agg(
            count("*"), F.sum("shipping_cost")
        )
        expected, actual = run_concurrently(self.spark, [expected.first, actual.first])
        if tuple(actual) != tuple(expected):
            raise LoadError(
                f"The fact's rows and cost are {tuple(actual)}, not {tuple(expected)}."
            )
        return check_target(silver_df, self.target)

    def _count_uses(
        self, written_df: DataFrame, replaced_df: DataFrame, batch_id: int
    ) -> DataFrame:
        def get_member_deltas(silver_df: DataFrame, sign: int) -> DataFrame:
            return star.extract_dimension_members(silver_df).withColumn(
                "change", lit(sign)
            )

        deltas = (
            get_member_deltas(written_df, 1)
            .union(get_member_deltas(replaced_df, -1))
            .groupBy("model", "member")
        )
        member_key = sha2(to_json(struct("model", "member")), 256)
        deltas = deltas.agg(F.sum("change").alias("change")).withColumn(
            "entry", member_key
        )
        deltas = checkpoint(deltas, "member-changes")
        previous_df = self.members.read(before=batch_id, only=KeySet(deltas, "entry"))
        previous_counts_df = previous_df.select(
            "entry", col("uses").alias("earlier_uses")
        )
        joined_df = deltas.join(previous_counts_df, "entry", "left").fillna(
            0, ["earlier_uses"]
        )
        ref_counts_df = joined_df.withColumn(
            "uses", col("earlier_uses") + col("change")
        )
        return self.members.write(batch_id, ref_counts_df)

    def _store_dimensions(self, changed_dims: set[str]) -> None:
        """Materialize dimensions whose members changed or that do not exist yet."""
        namespace = self.target.gold
        dims = star.build_dimensions_from_members(
            self.members.read().filter(col("uses") > 0), self.calendar
        )
        stale_dims = [
            name for name in dims if name in changed_dims or not namespace.has(name)
        ]
        run_concurrently(
            self.spark, [partial(namespace.materialize, n, dims[n]) for n in stale_dims]
        )

    def _rematched(self, changed_members_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the ids of existing shipments with a place matching an added or removed location."""

        def select_places(members_df: DataFrame) -> DataFrame:
            return members_df.filter(col("model") == star.LOCATION).selectExpr(
                "member AS place"
            )

        aliases_df = list_aliases(
            star.with_location_columns(select_places(changed_members_df)),
            star.location_aliases(),
            "city",
        )
        active_places_df = select_places(
            self.members.read(before=batch_id).filter(col("uses") > 0)
        )
        affected_places_df = checkpoint(
            active_places_df.join(
                aliases_df, col("place") == col("alias"), "left_semi"
            ),
            "places",
        )
        previous_df = self.silver.read(before=batch_id)
        if affected_places_df.isEmpty():
            return previous_df.select(_ID_COLUMN).filter(lit(False))
        shipment_places_df = previous_df.select(
            _ID_COLUMN, explode(array(*star.PLACE_ROLES)).alias("place")
        )
        return skewed_join(
            shipment_places_df, affected_places_df, ["place"], "left_semi"
        ).select(_ID_COLUMN)

    def _publish(self) -> None:
        target = self.target
        target.silver.publish_view(
            loading.TABLE, self.silver.as_sql(schemas.SILVER.names)
        )
        quarantine_sql = self.quarantine.as_sql(schemas.QUARANTINE.names)
        target.quarantine.publish_view(loading.TABLE, quarantine_sql)
        target.gold.publish_view(star.FACT, self.fact.as_sql(schemas.FACT.names))
        gold.publish_reports(target, REPORTS)
