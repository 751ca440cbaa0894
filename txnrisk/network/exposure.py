"""Measure each user's exposure to confirmed fraud by graph distance and risk propagation."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.values import null_to_zero
from txnrisk.network.instruments import (
    find_fraud_users,
    build_user_instruments,
    find_shared_instruments,
)
from txnrisk.operators.deliveries import earliest_per_key
from txnrisk.plans.hot_keys import get_small_input_threshold
from txnrisk.plans.joins import SaltedSide
from txnrisk.plans.scratch import LoopState, materialize, get_checkpoint_folder
from txnrisk.schemas import LONG, STRING, build_schema
from txnrisk.sources.batch_tables import BatchTable, LayeredTable, hash_partition
from txnrisk.sources.tables import read_tables

PROPAGATION_STEPS = 10
# The fraction of a user's risk that comes from their instruments; the rest comes from their initial value.
DAMPING = 0.85
# Propagation steps per query. Within a query, the edges are shuffled once per direction and then reused.
_STEPS_PER_QUERY = 5

# Most searches finish within this many steps. Deeper ones justify building shortcuts and bucketing large edge tables.
STEPS_BEFORE_SHORTCUTS = 6

_ROUTE_COLUMNS = ["hops", "nearest_source"]
_ROUTE_SCHEMA = build_schema(user_id=STRING, hops=LONG, nearest_source=STRING)
_WALK_SCHEMA = build_schema(
    user_id=STRING, second=STRING, last_but_one=STRING, last=STRING
)


class _Edges:
    """Edges between `user_id` and `instrument`, materialized once and prepared for salted joins on either key."""

    def __init__(self, edges: DataFrame):
        self.rows = materialized = materialize(edges)
        self._by_user = SaltedSide(materialized, ["user_id"], spread_by="instrument")
        self._by_instrument = SaltedSide(
            materialized, ["instrument"], spread_by="user_id"
        )

    def to_instruments(self, users: DataFrame, aggregate: Column) -> DataFrame:
        """Join `users` to their edges and aggregate per instrument."""
        return self._by_user.join(users).groupBy("instrument").agg(aggregate)

    def to_users(self, instruments: DataFrame, aggregate: Column) -> DataFrame:
        """Join `instruments` to their edges and aggregate per user."""
        return self._by_instrument.join(instruments).groupBy("user_id").agg(aggregate)


class _BucketedEdges:
    """Edges bucketed and sorted by each join key, so looking up a few users or instruments avoids a full scan."""

    def __init__(self, edges: DataFrame, path: str):
        self._tables = {
            key: LayeredTable(
                edges.sparkSession,
                f"{path}/{key}",
                edges.schema,
                [key],
                hash_partition(key),
            )
            for key in edges.columns
        }
        for table in self._tables.values():
            table.write(edges, 0)

    def to_instruments(self, users: DataFrame, aggregate: Column) -> DataFrame:
        return self._joined(users, "user_id").groupBy("instrument").agg(aggregate)

    def to_users(self, instruments: DataFrame, aggregate: Column) -> DataFrame:
        return self._joined(instruments, "instrument").groupBy("user_id").agg(aggregate)

    def _joined(self, df: DataFrame, join_key: str) -> DataFrame:
        return self._tables[join_key].around(df).join(df, join_key)


def compute_distances_to_fraud(
    transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Run a multi-source search from all fraud users, with no depth limit. Break ties by the smallest source id."""
    edges = find_shared_instruments(build_user_instruments(transactions)).select(
        "user_id", "instrument"
    )
    routes = find_shortest_paths(edges, find_fraud_users(transactions, verdicts)).read()
    return earliest_per_key(routes, ["user_id"], _ROUTE_COLUMNS).withColumn(
        "hops", F.col("hops").cast("int")
    )


def find_shortest_paths(shared_edges: DataFrame, sources: DataFrame) -> BatchTable:
    """Return a table with one batch per step, holding the users whose route improved and their new routes.

    Each step extends the previous step's routes by one hop. Deep searches also follow shortcuts, traversing a chain
    of n users in about log n steps. The search runs until no route improves, so the result is exact.
    """
    spark = sources.sparkSession
    scratch = get_checkpoint_folder(sources.sparkSession).child_until_exit()
    reached = BatchTable(spark, f"{scratch.path}/reached", _ROUTE_SCHEMA)
    instrument_state = LoopState()
    shortcuts = None
    reached.write(
        sources.withColumns(
            {"hops": F.lit(0).cast("long"), "nearest_source": F.col("user_id")}
        ),
        0,
    )
    edges = _Edges(shared_edges)
    route = F.struct(*_ROUTE_COLUMNS)
    best_route = F.min("route").alias("route")

    def extend_route(hops: Column | int) -> Column:
        return F.struct((F.col("hops") + hops).alias("hops"), "nearest_source").alias(
            "route"
        )

    for step in count():
        frontier = reached.read([step])
        if frontier.isEmpty():
            break
        if step == STEPS_BEFORE_SHORTCUTS:
            shortcuts = _build_chain_shortcuts(edges.rows, f"{scratch.path}/walks")
            if edges.rows.count() > get_small_input_threshold(spark):
                edges = _BucketedEdges(edges.rows, f"{scratch.path}/links")
        # Materialize so Spark knows the size and can join a small result without shuffling the edges.
        instrument_routes = instrument_state.replace(
            edges.to_instruments(
                frontier.select("user_id", extend_route(1)), best_route
            )
        )
        candidates = edges.to_users(instrument_routes, best_route)
        if shortcuts is not None:
            shortcut_routes = frontier.join(shortcuts, "user_id").select(
                "last", extend_route(F.col("length"))
            )
            candidates = (
                candidates.union(shortcut_routes).groupBy("user_id").agg(best_route)
            )
        known_routes = reached.read().select(
            F.col("user_id").alias("known_user"), route.alias("known_route")
        )
        improved = candidates.join(
            known_routes,
            F.expr("user_id = known_user AND known_route <= route"),
            "left_anti",
        )
        reached.write(improved.select("user_id", "route.*"), step + 1)
    return reached


def _build_chain_shortcuts(edges: DataFrame, path: str) -> DataFrame:
    """Build shortcuts (`last`, `length`) from each user in a chain to those 2, 4, 8, ... hops away by pointer doubling.

    A user is in a chain if two-user instruments connect them to exactly two other users.
    """
    user_aggs = (
        F.min("user_id").alias("a"),
        F.max("user_id").alias("b"),
        F.count("*").alias("n"),
    )
    pairs = edges.groupBy("instrument").agg(*user_aggs)
    user_edges = (
        pairs.filter("n = 2")
        .select(F.stack(F.lit(2), "a", "b", "b", "a").alias("user_id", "last"))
        .distinct()
    )
    neighbours = user_edges.groupBy("user_id").agg(
        F.array(F.min("last"), F.max("last")).alias("ends"), F.count("*").alias("n")
    )
    user_edges = neighbours.filter("n = 2").select(
        "user_id", F.explode("ends").alias("last")
    )
    walks = BatchTable(edges.sparkSession, path, _WALK_SCHEMA)
    walks.write(
        user_edges.withColumns(
            {"second": F.col("last"), "last_but_one": F.col("user_id")}
        ),
        0,
    )
    # Walks on a cycle can be extended indefinitely, but none needs to be longer than the edge count.
    for level in range(walks.read([0]).count().bit_length()):
        prefixes = walks.read([level])
        if prefixes.isEmpty():
            break
        suffixes = prefixes.toDF("last", "next", "new_last_but_one", "new_last")
        doubled = prefixes.join(suffixes, "last").filter("next != last_but_one")
        walks.write(
            doubled.select("user_id", "second", "new_last_but_one", "new_last").toDF(
                *_WALK_SCHEMA.names
            ),
            level + 1,
        )
    return (
        walks.read_numbered()
        .filter("batch > 0")
        .selectExpr("user_id", "last", "shiftleft(1L, int(batch)) AS length")
    )


def propagate_risk(
    transactions: DataFrame,
    verdicts: DataFrame,
    steps: int = PROPAGATION_STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Initialize fraud users to 1, then iteratively average over each instrument's users and each user's instruments.

    A single-user instrument only returns that user's own value, so each user's unshared instruments are collapsed into
    one edge weighted by their count. Users with no shared instruments skip propagation and keep their initial value.
    """
    user_instruments = materialize(
        find_shared_instruments(build_user_instruments(transactions), "left")
    )
    instrument_counts = user_instruments.groupBy("user_id").agg(
        F.count("first_user").alias("shared"),
        (F.count("instrument") - F.count("first_user")).alias("weight"),
    )
    sources = find_fraud_users(transactions, verdicts).withColumn("start", F.lit(1.0))
    users = materialize(
        instrument_counts.join(sources, "user_id", "left").withColumn(
            "start", null_to_zero("start")
        )
    )

    linked_users = users.filter("shared > 0")
    self_loops = linked_users.select(
        "user_id",
        F.concat(F.lit("own:"), "user_id").alias("instrument"),
        "weight",
        "start",
    )
    edges = _Edges(
        self_loops.union(
            user_instruments.dropna(subset=["first_user"]).select(
                "user_id", "instrument", F.lit(1), F.lit(0.0)
            )
        )
    )
    incoming_risk = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    new_risk = F.least(
        (1 - damping) * F.max("start") + damping * incoming_risk, F.lit(1.0)
    ).alias("risk")

    risks = linked_users.select("user_id", F.col("start").alias("risk"))
    state = LoopState()
    for step in range(steps):
        if step and step % _STEPS_PER_QUERY == 0:
            risks = state.replace(risks)
        risks = edges.to_users(
            edges.to_instruments(risks, F.avg("risk").alias("value")), new_risk
        )
    return users.join(risks, "user_id", "left").select(
        "user_id",
        (F.col("start") > 0).alias("is_source"),
        F.coalesce("risk", "start").alias("risk"),
    )


def hops_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared cards or devices between each user and the nearest user with confirmed fraud."""
    return compute_distances_to_fraud(
        *read_tables(spark, data_dir, "transactions", "verdicts")
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from users with confirmed fraud over shared cards and devices, scoring each user from 0 to 1."""
    return propagate_risk(*read_tables(spark, data_dir, "transactions", "verdicts"))
