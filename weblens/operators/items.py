"""What pages have in common: items seen by the same visitors, and the links between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.columns import is_blank
from weblens.sinks.tables import stored

FEW_ITEMS = 200  # pairs are counted visitor by visitor up to so many items


def _numbered(df: DataFrame, name: str, *order) -> DataFrame:
    """``df`` with a number in column ``name`` that grows in the given order."""
    return stored(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), name)


def related_items(track: DataFrame, part: str = "/item/", k: int = 10, min_visitors: int = 2) -> DataFrame:
    """Per item page, the ``k`` others with most visitors in common: ``url, related_url, common_visitors, position``.

    An item page is a url that contains ``part``.  Visitors of few items are
    counted pair by pair.  A visitor of many, such as a crawler, would make a
    pair of every two, so these are counted only for pairs that can enter a list.
    """
    views = stored(track.where(F.contains("url", F.lit(part)) & ~is_blank("guid")).select("guid", "url").distinct(), "item-views")
    urls = _numbered(views.select("url").distinct(), "item", "url")
    many = _numbered(views.groupBy("guid").agg(F.count("*").alias("items")).where(F.col("items") > FEW_ITEMS),
                     "visitor", F.desc("items"), "guid")
    views = views.join(urls, "url")
    few_items = views.join(many, "guid", "left_anti")
    many_items = stored(views.join(many, "guid").select("item", "visitor"), "item-views")

    one, other = few_items.alias("one"), few_items.alias("other")
    pairs = stored(one.join(other, F.expr("one.guid = other.guid AND one.item < other.item"))
                   .groupBy(F.col("one.item").alias("low"), F.col("other.item").alias("high")).agg(F.count("*").alias("common")), "item-pairs")
    checked = _pairs_to_check(pairs, many_items, k, min_visitors)
    shared = (checked.join(many_items.withColumnRenamed("item", "fewer"), "fewer")
              .join(many_items.withColumnRenamed("item", "more"), ["more", "visitor"], "left_semi")
              .select("low", "high", F.lit(1).cast("long").alias("common")))

    counted = (pairs.unionByName(shared).groupBy("low", "high").agg(F.sum("common").alias("common"))
               .where(F.col("common") >= min_visitors))
    order = Window.partitionBy("item").orderBy(F.desc("common"), "related")
    return (_both_ways(counted).withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .join(urls, "item").join(urls.select(F.col("url").alias("related_url"), F.col("item").alias("related")), "related")
            .select("url", "related_url", F.col("common").alias("common_visitors"), "position"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.inline(F.array(F.struct(F.col("low").alias("item"), F.col("high").alias("related"), "common"),
                                         F.struct(F.col("high").alias("item"), F.col("low").alias("related"), "common"))))


def _pairs_to_check(pairs: DataFrame, many_items: DataFrame, k: int, min_visitors: int) -> DataFrame:
    """Pairs that visitors of many items may bring into a list: ``low, high``, and which has ``fewer`` or ``more`` of them.

    An item's list takes no pair with fewer than ``least`` common visitors.  A
    pair without a common visitor of few items reaches that in two ways.  It
    shares one of the item's visitors besides the ``least`` with most items;
    those left have few items or are few.  Or it shares just these ``least``, and
    of all such pairs the first ``k`` in the order of urls are enough.
    """
    by_common = Window.partitionBy("item").orderBy(F.desc("common"))
    last = (_both_ways(pairs).withColumn("place", F.row_number().over(by_common)).where(F.col("place") == k)
            .select("item", F.col("common").alias("last")))
    # Visitors are numbered from the one with most items.
    seen_by = many_items.groupBy("item").agg(F.sort_array(F.collect_list("visitor")).alias("visitors"))
    alike = seen_by.groupBy("visitors").count().where(F.col("count") > k).select("visitors", F.size("visitors").alias("alike"))
    seen_by = stored(seen_by.join(alike, "visitors", "left").join(last, "item", "left").select(
        "item", "visitors", F.size("visitors").alias("many"),
        F.greatest(F.lit(min_visitors), "alike", "last").cast("int").alias("least")), "items-seen-by")

    related = many_items.withColumnRenamed("item", "related")
    besides = seen_by.where("many > least").select("item", F.explode(F.expr("slice(visitors, least + 1, many - least)")).alias("visitor"))
    found = besides.join(related, "visitor").select("item", "related")

    just = seen_by.where("many >= least").select("item", F.expr("slice(visitors, 1, least)").alias("these"))
    seen_by_last = just.select("these", F.element_at("these", -1).alias("visitor")).distinct().join(related, "visitor")
    seen_by_all = (seen_by_last.select("these", "related", F.explode("these").alias("visitor")).join(related, ["related", "visitor"])
                   .groupBy("these", "related").count().where(F.col("count") == F.size("these")))
    first_urls = Window.partitionBy("these").orderBy("related")
    # One more than k, as an item may stand in its own list.
    first = seen_by_all.withColumn("place", F.row_number().over(first_urls)).where(F.col("place") <= k + 1)
    found = found.unionByName(just.join(first, "these").select("item", "related")).where("item != related").select(
        F.least("item", "related").alias("low"), F.greatest("item", "related").alias("high"), F.lit(0).cast("long").alias("common"))

    low, high = (seen_by.select(F.col("item").alias(side), F.struct("many", "least").alias(f"of_{side}")) for side in ("low", "high"))
    return (pairs.unionByName(found).groupBy("low", "high").agg(F.max("common").alias("common")).join(low, "low").join(high, "high")
            .where("common + least(of_low.many, of_high.many) >= least(of_low.least, of_high.least)")
            .select("low", "high", F.expr("if(of_low.many < of_high.many, low, high)").alias("fewer"),
                    F.expr("if(of_low.many < of_high.many, high, low)").alias("more")))


def page_importance(track: DataFrame, damping: float = 0.85, change: float = 1e-4, rounds: int = 5) -> DataFrame:
    """The share of its time that an endless walk over the links spends on each page: ``page, importance``.

    ``track`` needs ``referer``.  A link leads from referer to url and weighs as
    many as the visitors who took it.  With a chance of ``damping`` the walk
    follows a link of its page, otherwise it goes to any page.

    The walk from pages without links to any page only adds the same share to
    all pages, so it is left out until the shares are scaled to 1.  Every few
    ``rounds`` the shares are written and scaled so that as much leaves the
    pages as arrives; without that, most rounds would only make all shares grow
    alike.  The job ends when no share changed by more than ``change`` of itself.
    """
    links = (track.where(~is_blank("referer") & ~is_blank("url") & (F.col("referer") != F.col("url")))
             .select("referer", "url", "guid").distinct().groupBy("referer", "url").agg(F.count("*").alias("weight")))
    links = stored(links, "page-links")
    total = links.groupBy("referer").agg(F.sum("weight").alias("total"))
    steps = stored(links.join(total, "referer").select(
        F.col("referer").alias("page"), "url", (F.col("weight") / F.col("total") * damping).alias("share")), "page-steps")
    pages = steps.select("page").union(steps.select("url")).distinct()
    ranks = stored(pages.select("page", F.lit(1.0).alias("rank"), F.lit(0.0).alias("before")), "page-ranks")
    base = ranks.select("page", F.lit(1.0).alias("arriving"))
    while True:
        for _ in range(rounds):
            moves = ranks.join(steps, "page").select(F.col("url").alias("page"), (F.col("rank") * F.col("share")).alias("arriving"))
            now = base.union(moves).groupBy("page").agg(F.sum("arriving").alias("now"))
            ranks = now.join(ranks, "page").select("page", F.col("now").alias("rank"), F.col("rank").alias("before"))
        ranks = stored(ranks, "page-ranks")
        last = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")).alias("changed"),
                         F.count("*").alias("pages"), F.sum(F.col("rank") - F.col("before")).alias("grown")).first()
        if not last.pages or last.changed <= change:
            break
        scale = last.pages / (last.pages - last.grown)
        ranks = ranks.select("page", (1 + (F.col("rank") - 1) * scale).alias("rank"))
    return ranks.select("page", (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("importance"))
