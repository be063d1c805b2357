"""Deliveries: how sellers did before each purchase, what will be late, and what is on its way.

Times come from raw order headers and are read as ISO-8601, UTC. Days are UTC days.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factline.contracts import DELIVERED_STATUSES
from factline.functions import normalize_state, parse_double, parse_iso_timestamp
from factline.functions.timestamps import utc_date
from factline.plans.order_facts import clean_customers
from factline.sinks.steps import written_step

DAY = 86_400_000_000
"""Microseconds."""

RECENT_DAYS = 90
PRIOR_ORDERS = 50
"""Orders with the usual share of late ones that are added to those of each state and seller."""

PROMISE_KNOTS = range(0, 60, 5)
"""Promised days at which the odds of being late may change their slope."""


def settled_deliveries(headers: DataFrame) -> DataFrame:
    """(order_id, customer_id, purchased_at, delivered_at, promised_at, late) of delivered orders with readable times.

    Copies with equal times count once, with the least customer_id; orders whose copies
    disagree about a time are left out. An order is late if its day of delivery is after
    the promised day.
    """
    times = {"purchased_at": "order_purchase_timestamp", "delivered_at": "order_delivered_customer_date", "promised_at": "order_estimated_delivery_date"}
    read = headers.where(F.col("order_id").isNotNull() & F.col("order_status").isin(*DELIVERED_STATUSES))
    read = read.select("order_id", "customer_id", F.struct(*(parse_iso_timestamp(c).alias(name) for name, c in times.items())).alias("times"))
    read = read.where(" AND ".join(f"times.{name} IS NOT NULL" for name in times))
    orders = read.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min("times").alias("times"), F.max("times").alias("other_times"))
    orders = orders.where("times = other_times").select("order_id", "customer_id", "times.*")
    return orders.withColumn("late", utc_date("delivered_at") > utc_date("promised_at"))


def seller_record_at_purchase(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per delivered order and seller, the seller's other orders delivered before the purchase.

    Deliveries and purchases become events on one time line per seller. Running counts
    are taken within each day of a seller, and days are added up, one row each, so no
    task holds all orders of a large seller. What was delivered in the last 90 days is
    the count at the purchase less the count 90 days before it.
    """
    pairs = items.where("order_id IS NOT NULL AND seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    orders = settled_deliveries(headers).join(pairs, "order_id")
    bought, delivered = F.unix_micros("purchased_at"), F.unix_micros("delivered_at")
    orders = orders.select("order_id", "seller_id", bought.alias("bought"), delivered.alias("delivered"), F.col("late").cast("long").alias("late"))

    def event(at: Column, kind: str, n: int = 0, late: Column = F.lit(0)) -> Column:
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.lit(n).cast("long").alias("n"), late.cast("long").alias("n_late"))

    # Times can say that an order was delivered before its purchase; it isn't part of its own record even then.
    early = F.when(F.col("delivered") < F.col("bought"), F.col("delivered"))
    asked = {"": F.col("bought"), "_old": F.col("bought") - RECENT_DAYS * DAY, "_own": early, "_past_own": early + 1}
    # "ask" sorts before "deliver": what is delivered at the time asked for doesn't count
    kinds = F.array(*(event(at, f"ask{name}") for name, at in asked.items()), event(F.col("delivered"), "deliver", 1, F.col("late")))
    events = orders.withColumn("event", F.explode(kinds)).select("*", "event.*").drop("event").where("at IS NOT NULL")
    events = events.withColumn("day", F.floor(F.col("at") / DAY))
    delivery = F.when(F.col("n") == 1, F.col("at"))

    zero = F.lit(0).cast("long")
    before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("seller_id", "day").agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"), F.max(delivery).alias("last"))
    days = days.select("seller_id", "day", *(F.coalesce(F.sum(c).over(before), zero).alias(f"{c}_before") for c in ("n", "n_late")), F.max("last").over(before).alias("last_before"))

    so_far = Window.partitionBy("seller_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    rows = events.join(days, ["seller_id", "day"]).withColumns({
        "done": F.col("n_before") + F.coalesce(F.sum("n").over(so_far), zero),
        "done_late": F.col("n_late_before") + F.coalesce(F.sum("n_late").over(so_far), zero),
        "last": F.coalesce(F.max(delivery).over(so_far), "last_before"),
    })
    answers = [F.max(F.when(F.col("kind") == f"ask{name}", F.col(c))).alias(f"{c}{name}") for name in asked for c in ("done", "done_late", "last")]
    found = rows.where("n = 0").groupBy("order_id", "seller_id", "bought", "delivered", "late").agg(*answers)

    own, own_old = ((F.col("delivered") < at).cast("long") for at in (asked[""], asked["_old"]))
    n, n_late = F.col("done") - own, F.col("done_late") - own * F.col("late")
    recent, recent_late = n - F.col("done_old") + own_old, n_late - F.col("done_late_old") + own_old * F.col("late")
    only_own = (F.col("last") == F.col("last_past_own")) & (F.col("done_past_own") - F.col("done_own") == 1)
    last = F.when(only_own, F.col("last_own")).otherwise(F.col("last"))
    return found.select(
        "order_id", "seller_id", F.timestamp_micros("bought").alias("purchased_at"), n.alias("delivered_before"), F.when(n > 0, n_late / n).alias("late_share"),
        F.timestamp_micros(last).alias("last_delivery_at"), recent.alias("delivered_90d"), F.when(recent > 0, recent_late / recent).alias("late_share_90d"),
    )


def late_delivery_forecast(customers: DataFrame, headers: DataFrame, items: DataFrame, learn_until: str = "2023-07-01") -> DataFrame:
    """(order_id, late, late_probability) of delivered orders purchased from ``learn_until`` (a UTC day) on.

    A logistic regression over the orders delivered before that day. It sees what is
    known at a purchase: the days promised, the customer's state, the order's sellers,
    size and freight. States and sellers enter as their share of late orders among those
    learned from, drawn towards the usual share where orders are few. Without any
    order to learn from, the probability is 0.5.
    """
    start = parse_iso_timestamp(F.lit(learn_until))
    orders = settled_deliveries(headers)
    state = clean_customers(customers).select("customer_id", F.btrim(normalize_state("customer_state")).alias("state"))
    bought = items.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("seller_id").alias("seller_id"), F.count("*").alias("n_items"), F.max(parse_double("freight_value")).alias("freight"))
    known = orders.join(state, "customer_id", "left").join(bought, "order_id", "left")
    freight = F.when(F.col("freight").between(0, 1e6), F.log1p("freight")).otherwise(0.0)
    promised = (F.unix_micros("promised_at") - F.unix_micros("purchased_at")) / DAY
    slopes = {f"past_{knot}": F.least(F.greatest(promised - knot, F.lit(0.0)), F.lit(60.0)) for knot in PROMISE_KNOTS}
    known = known.select("order_id", "late", "purchased_at", "delivered_at", F.coalesce("state", F.lit("")).alias("state"), F.coalesce("seller_id", F.lit("")).alias("seller"),
                         F.log1p(F.coalesce("n_items", F.lit(0))).alias("size"), freight.alias("freight"), *(slope.alias(name) for name, slope in slopes.items()))
    known = written_step(known, "known-at-purchase")
    past, late = known.where(F.col("delivered_at") < start), F.col("late").cast("double")
    usual = past.agg(F.avg(late)).first()[0]
    asked = known.where(F.col("purchased_at") >= start)
    if usual is None:
        return asked.select("order_id", "late", F.lit(0.5).alias("late_probability"))

    shares = {}
    for column in ("state", "seller"):
        share = (F.sum(late) + usual * PRIOR_ORDERS) / (F.count("*") + PRIOR_ORDERS)
        shares[column] = past.groupBy(column).agg(share.alias(f"{column}_share"))
    features = VectorAssembler(inputCols=[*slopes, "state_share", "seller_share", "size", "freight"], outputCol="features")

    def prepared(rows: DataFrame) -> DataFrame:
        for column, share in shares.items():
            rows = rows.join(share, column, "left").fillna(usual, [f"{column}_share"])
        return features.transform(rows).select("order_id", "late", late.alias("label"), "features")

    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(prepared(past))
    return model.transform(prepared(asked)).select("order_id", "late", vector_to_array("probability")[1].alias("late_probability"))


def open_deliveries_by_day(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Per customer state and day, the orders on their way at its end and those overdue.

    An order counts from its handover to the day before its delivery. Each order only
    adds one where it starts and takes one away where it ends; the sums over days follow
    from those per state and day, however long orders are on their way.
    """
    columns = {"handover": "order_delivered_carrier_date", "delivery": "order_delivered_customer_date", "promised": "order_estimated_delivery_date"}
    read = headers.where("order_id IS NOT NULL").select("order_id", "customer_id", *(parse_iso_timestamp(c).alias(name) for name, c in columns.items()))
    orders = read.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), *(utc_date(F.min(name)).alias(name) for name in columns)).where("handover IS NOT NULL")
    state = clean_customers(customers).where("customer_id IS NOT NULL").select("customer_id", "customer_state")
    orders = orders.join(state, "customer_id", "left").withColumn("customer_state", F.coalesce("customer_state", F.lit("")))

    def change(day: Column, opened: int, overdue: int) -> Column:
        return F.struct(day.alias("day"), F.lit(opened).cast("long").alias("opened"), F.lit(overdue).cast("long").alias("overdue"))

    ended = F.greatest("delivery", "handover")  # NULL deliveries are passed over
    late_from = F.greatest("handover", F.date_add("promised", 1))
    closed = F.when(F.col("delivery").isNotNull(), ended)
    is_late = F.col("promised").isNotNull() & (closed.isNull() | (late_from < closed))
    changes = F.array(change(F.col("handover"), 1, 0), change(closed, -1, 0), change(F.when(is_late, late_from), 0, 1), change(F.when(is_late, closed), 0, -1))
    daily = orders.select("customer_state", F.explode(changes).alias("change")).select("customer_state", "change.*").where("day IS NOT NULL")
    daily = daily.groupBy("customer_state", "day").agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))

    states = orders.groupBy("customer_state").agg(F.min("handover").alias("first"), F.max(F.greatest("handover", "delivery")).alias("last"))
    all_states = Window.partitionBy()  # one row per state
    calendar = states.select("customer_state", F.min("first").over(all_states).alias("from"), F.max("last").over(all_states).alias("to")).select("customer_state", F.explode(F.sequence("from", "to")).alias("day"))
    so_far = Window.partitionBy("customer_state").orderBy("day")
    counted = calendar.join(daily, ["customer_state", "day"], "left").fillna(0, ["opened", "overdue"])
    return counted.select("customer_state", "day", F.sum("opened").over(so_far).alias("open_orders"), F.sum("overdue").over(so_far).alias("overdue_orders"))
