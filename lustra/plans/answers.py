"""Ad-hoc metrics and end-to-end question answering over whole tables of questions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.operators import metrics
from lustra.operators import questions as qs
from lustra.operators import retail as ops
from lustra.operators.conversations import DOCUMENT_WORDS, route_column
from lustra.operators.ranking import best_sentences
from lustra.operators.retail import IN_STORE
from lustra.plans import retail
from lustra.plans.documents import chunks_of
from lustra.plans.pipeline import NO_MATCH
from lustra.plans.ranking import ranked_chunks
from lustra.session import materialize
from lustra.sources.catalog import publish_table
from lustra.sources.feeds import Feeds


# Requests as a buyer or store manager words them.
REQUESTS = {
    "Sales by category and channel": metrics.MetricRequest(["net revenue", "units sold", "order count"], ["category", "channel"]),
    "What baskets cost by payment method": metrics.MetricRequest(["order total", "average order value"], ["payment_method"]),
    "Do larger shops sell more": metrics.MetricRequest(["sales", "buyers"], ["store size"], {"channel": IN_STORE}),
    "Stock by shop format and category": metrics.MetricRequest(["stock level", "reorders"], ["store_type", "category"], view="stock"),
}


def metric_query(spark: SparkSession, folder: str) -> DataFrame:
    """The figures behind every request, one row for each group and measure."""
    f = Feeds(spark, folder)
    sales = [r for r in REQUESTS.values() if r.view == "sales"]
    needed = {"order_id", "customer_id", "quantity", "revenue", "total_amount"} | {metrics.column(c) for r in sales for c in [*r.by, *r.filters]}
    views = {
        "sales": materialize(metrics.sales_view(f.purchase_lines, f.purchases, f.products, f.shoppers, f.stores).select(*sorted(needed)), "metrics"),
        "stock": metrics.stock_view(f.stock_levels, f.stores, f.products),
    }

    def figures(text, request):
        found = metrics.metric_query(views[request.view], request)
        groups = [F.col(metrics.column(c)).cast("string") for c in request.by]
        measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(metrics.resolve(m)).cast("double").alias("value")) for m in request.measures])
        return found.select(F.lit(text).alias("request"), F.array(*groups).alias("groups"), F.inline(measures))

    return reduce(DataFrame.unionByName, [figures(text, request) for text, request in REQUESTS.items()])


NO_FIGURES = "I have no figures for that question."
# Words that ask the policy documents too, beyond those that route a question.
MORE_DOCUMENT_WORDS = ["returned", "refunded", "opening", "hours"]


def question_answering_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Route every distinct logged question, answer data questions from figures over all sales and
    stock and document questions from the best policy passage, and word one answer per question."""
    f = Feeds(spark, folder)
    questions = f.answer_runs.filter(F.col("query").isNotNull()).select("query").distinct()
    routed = materialize(
        questions.select("query", route_column("query", document_words=DOCUMENT_WORDS + MORE_DOCUMENT_WORDS).alias("route"),
                         qs.read_question("query").alias("asked"))
        .select("query", "route", "asked.*"), "questions")
    most = routed.agg(F.max("items")).first()[0] or qs.DEFAULT_ITEMS
    sold = materialize(qs.sold_lines_with_orders(f.purchase_lines, f.purchases), "sold-lines")
    facts = qs.figures(sold, f.purchases, f.products, f.shoppers, f.stores, f.stock_levels, most)
    data = qs.answer_with_figures(routed.filter(F.col("route").isin("data", "both")), facts)

    chunks = materialize(chunks_of(f.doc_files), "chunks")
    needs_docs = routed.filter(F.col("route").isin("documents", "both")).select("query")
    hits = ranked_chunks(needs_docs, chunks, k=1).select("query", "chunk_id", "source_file")
    passages = hits.join(chunks.select("chunk_id", "chunk_to_retrieve"), "chunk_id").select(
        "query", "source_file", best_sentences("chunk_to_retrieve", "query").alias("quoted"))

    joined = routed.select("query", "route").join(data, "query", "left").join(passages, "query", "left")
    data_part = F.concat(F.lit("Based on the sales data, "), F.col("data_answer"), F.lit("."))
    doc_part = F.concat(F.lit("According to the policy documents ("), F.col("source_file"), F.lit("): "), F.col("quoted"))
    answer = (
        F.when(F.col("route") == "data", F.coalesce(data_part, F.lit(NO_FIGURES)))
        .when(F.col("route") == "documents", F.coalesce(doc_part, F.lit(NO_MATCH)))
        .when(F.col("route") == "both", F.coalesce(F.concat_ws(" ", data_part, doc_part), F.lit(NO_FIGURES)))
        .when(F.col("route") == "time", F.date_format(F.current_timestamp(), "'It is' HH:mm 'on' yyyy-MM-dd '('VV')'."))
        .otherwise(F.lit("I can help with sales, stock and store policy questions."))
    )
    return joined.select("query", "route", answer.alias("answer"), "source_file")


# The benchmark questions with the report that answers each, its group columns and its figure.
BENCHMARK = [
    ("Rank our ten biggest earners among all products.", retail.top_products, retail.TOP_PRODUCTS_SQL, ["product_id"], "total_revenue"),
    ("At which shop do customers pay most per purchase?", retail.top_store_by_aov, retail.TOP_STORE_BY_AOV_SQL, ["store_id"], "avg_order_value"),
    ("What does a buyer bring in at each membership level?", retail.spend_by_tier, retail.SPEND_BY_TIER_SQL, ["loyalty_tier"], "revenue_per_buyer"),
    ("How much of our turnover comes from organic goods, in percent?", retail.organic_share, retail.ORGANIC_SHARE_SQL, [], "organic_pct"),
    ("What do people buy on the web, and what in the shops, by type of product?", retail.category_by_channel, retail.CATEGORY_BY_CHANNEL_SQL,
     ["channel", "category"], "units"),
    ("Where are the shelves most in need of new stock?", retail.stores_by_reorders, retail.STORES_BY_REORDERS_SQL, ["store_id"], "reorder_count"),
    ("How did turnover move from month to month in 2024?", retail.monthly_revenue_for_year, retail.MONTHLY_REVENUE_FOR_YEAR_SQL,
     ["order_month"], "monthly_revenue"),
    ("Whose products do customers score best?", retail.top_rated_brands, retail.TOP_RATED_BRANDS_SQL, ["brand"], "avg_rating"),
    ("How many items go into one order, for each channel and membership level?", retail.basket_size, retail.BASKET_SIZE_SQL,
     ["channel", "loyalty_tier"], "avg_units"),
    ("Where do the buyers live who spend most in total, by state?", retail.revenue_by_state, retail.REVENUE_BY_STATE_SQL, ["state"], "revenue"),
]


def _group_sql(column: str) -> str:
    return f"strftime({column}, '%Y-%m')" if column == "order_month" else f"CAST({column} AS VARCHAR)"


BENCHMARK_ANSWERS_SQL = " UNION ALL ".join(
    f"SELECT {no} AS question_no, '{text}' AS question, "
    + ", ".join(f"{_group_sql(by[i]) if i < len(by) else 'CAST(NULL AS VARCHAR)'} AS group_{i + 1}" for i in range(2))
    + f", CAST({value} AS DOUBLE) AS value FROM ({sql})"
    for no, (text, _, sql, by, value) in enumerate(BENCHMARK, start=1)
)


def benchmark_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The true answers to the benchmark questions, one row per figure; published as
    ``lustra_answers.benchmark`` so that an assistant's answers can be judged against them."""
    def group(by, i):
        if i >= len(by):
            return F.lit(None).cast("string")
        return F.date_format(by[i], "yyyy-MM") if by[i] == "order_month" else F.col(by[i]).cast("string")

    answers = reduce(DataFrame.unionByName, [
        report(spark, folder).select(F.lit(no).alias("question_no"), F.lit(text).alias("question"), group(by, 0).alias("group_1"),
                                     group(by, 1).alias("group_2"), F.col(value).cast("double").alias("value"))
        for no, (text, report, _, by, value) in enumerate(BENCHMARK, start=1)
    ])
    return publish_table(spark, answers, "lustra_answers.benchmark", "True answers to the benchmark questions")
