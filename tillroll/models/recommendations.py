"""Product recommendations based on what similar customers buy.

Communities are detected in the bipartite customer-product graph by modularity-based label
propagation (Barber and Clark, Physical Review E, 2009). A product's score is the share of the
community that bought it, smoothed towards its share of all customers.

Unlike a factor model, this never scores every product for every customer. Members of a community
share one ranking, so the exact top recommendations come from the top of the community and global
rankings, and the cost grows only with the number of purchases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillroll.analysis.sales import filter_merchandise_rows, join_invoices
from tillroll.functions.periods import day_index
from tillroll.models.backtest import hold_out
from tillroll.operators.lookup import lookup
from tillroll.operators.ranking import with_row_number
from tillroll.schemas import Star
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

# Prior weight, in customers, for smoothing a community's purchase shares towards the global ones.
PRIOR_CUSTOMERS = 10

# Candidate ranks are generated in blocks of this size to spread a high-volume customer across tasks.
_BLOCK_SIZE = 10_000


def recommend(
    star: Star, held_out_days: int = 90, offers: int = 10, passes: int = 2
) -> DataFrame:
    """Recommend the top merchandise products that each customer had not bought by the cutoff."""
    cutoff = hold_out(star.invoices, held_out_days).cutoff
    return recommend_by_community(
        materialize(get_purchases(star, day_index() <= cutoff)), offers, passes
    )


def recommend_by_community(
    purchases: DataFrame, offers: int = 10, passes: int = 2
) -> DataFrame:
    """Recommend the most popular products in each customer's community that they have not bought."""
    return _get_top_unpurchased(
        purchases, detect_communities(purchases, passes), offers
    )


def get_purchases(star: Star, invoice_filter: Column) -> DataFrame:
    """Return distinct customer-product pairs for merchandise on invoices matching `invoice_filter`."""
    invoices = star.invoices.filter(invoice_filter).select("invoice_no", "customer_id")
    purchases = (
        join_invoices(star.invoice_lines, invoices)
        .select("customer_id", "stock_code")
        .distinct()
    )
    return filter_merchandise_rows(materialize(purchases), star.products)


def recommend_best_sellers(purchases: DataFrame, offers: int = 10) -> DataFrame:
    """Recommend each customer's unpurchased products with the most buyers, as a popularity baseline."""
    single_community = _compute_degrees(purchases, "customer_id").withColumns(
        {"community": lit(0), "members": lit(0)}
    )
    return _get_top_unpurchased(purchases, materialize(single_community), offers).drop(
        "score"
    )


def _get_top_unpurchased(
    purchases: DataFrame, customers: DataFrame, offers: int
) -> DataFrame:
    # Force a sort-merge join, as both sides grow with the purchases. Spark estimates the size of the
    # exploded candidate ranks from the customer rows, and would broadcast them without the hint.
    rankings = _rank_products(purchases, customers).hint("merge")
    candidates = _get_candidate_ranks(customers, offers).join(
        rankings, ["list", "place"]
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "stock_code")
    return (
        candidates.select(
            "customer_id", "stock_code", (col("buyers") / col("peers")).alias("score")
        )
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "stock_code")
        .agg(
            F.max("score").alias("score"),
            bool_and(isnotnull("score")).alias("unbought"),
        )
        .filter("unbought")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("offer_rank"),
            "stock_code",
            "score",
        )
        .filter(col("offer_rank") <= offers)
    )


def _compute_degrees(purchases: DataFrame, key: str) -> DataFrame:
    return purchases.groupBy(key).agg(count("*").alias("degree"))


def detect_communities(purchases: DataFrame, passes: int) -> DataFrame:
    """Return each customer's `degree` (products bought), `community` and community size (`members`).

    Every customer starts in a singleton community. Each pass propagates labels to the products and
    then back to the customers. A community's `volume` is the sum of its members' degrees.
    """
    edge_count = purchases.count()
    initial_state = {
        "community": xxhash64("customer_id"),
        "volume": col("degree"),
        "members": lit(1),
    }
    customers, products = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(
            _compute_degrees(purchases, "customer_id").withColumns(initial_state)
        ),
        lambda: materialize(_compute_degrees(purchases, "stock_code")),
    )
    for _ in range(passes):
        products = _propagate_labels(purchases, edge_count, products, customers)
        customers = _propagate_labels(purchases, edge_count, customers, products)
    return customers


def _propagate_labels(
    purchases: DataFrame, edge_count: int, nodes: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Assign each node (customer or product) to the neighbouring community with the highest modularity gain."""
    node_key = nodes.columns[0]
    neighbour_key = neighbours.columns[0]
    modularity_gain = col("count") - col("degree") * (col("volume") / edge_count)
    assignments = materialize(
        lookup(
            purchases,
            neighbours.select(neighbour_key, "community", "volume"),
            [neighbour_key],
        )
        .groupBy(node_key, "community", "volume")
        .count()
        .join(nodes.select(node_key, "degree"), node_key)
        .groupBy(node_key, "degree")
        .agg(
            F.max(struct(modularity_gain, "community"))["community"].alias("community")
        )
    )
    sizes = assignments.groupBy("community").agg(
        F.sum("degree").alias("volume"), count("*").alias("members")
    )
    updated_nodes = lookup(assignments, materialize(sizes), ["community"])
    return materialize(updated_nodes.select(node_key, "degree", *sizes.columns))


def _rank_products(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank purchased products within each community and globally (list "all"), with the rank in `place`."""
    prior = PRIOR_CUSTOMERS * count("*") / customers.count()
    global_priors = materialize(
        purchases.groupBy("stock_code").agg(prior.alias("buyers"))
    )
    community_counts = (
        lookup(purchases, customers, ["customer_id"])
        .groupBy(F.hex("community").alias("list"), "stock_code")
        .count()
        .join(global_priors, "stock_code")
        .select("list", "stock_code", (col("count") + col("buyers")).alias("buyers"))
    )
    buyer_counts = community_counts.unionByName(
        global_priors.withColumn("list", lit("all"))
    )
    return with_row_number(
        buyer_counts, "place", [desc("buyers"), "stock_code"], groups=["list"]
    )


def _get_candidate_ranks(customers: DataFrame, offers: int) -> DataFrame:
    """Generate enough community and global ranks per customer to leave `offers` after excluding purchases."""
    max_rank = col("degree") + offers
    start = col("start")
    return (
        customers.withColumn(
            "start", explode(sequence(lit(1), max_rank, lit(_BLOCK_SIZE)))
        )
        .repartition("customer_id", "start")
        .withColumn(
            "place", explode(sequence(start, least(start + _BLOCK_SIZE - 1, max_rank)))
        )
        .select(
            "customer_id",
            (col("members") + PRIOR_CUSTOMERS).alias("peers"),
            explode(array(F.hex("community"), lit("all"))).alias("list"),
            "place",
        )
    )
