"""What chains of links join: browsers of one person, and staff below a manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.columns import is_blank
from weblens.sinks.tables import stored


def lowest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``) but the smallest of its group, that smallest one: ``node, lowest``.

    Each round hangs all larger neighbours of a node on its smallest neighbour,
    then all smaller ones, until every group is a star around its smallest node.
    A round never has more links than the one before has ends, however many
    links a node has, and long chains shorten by a large part each time.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        ways = links.union(links.select("b", "a"))
        lowest = ways.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("lowest"))
        larger = stored(ways.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
                        .distinct(), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("lowest"))
        smaller = larger.join(lowest, "a").where("b != lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        links = stored(smaller.union(lowest).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("lowest"))


def visitor_identities(track: DataFrame) -> DataFrame:
    """The person behind every browser: ``guid, person_id, person_guids, person_accounts``.

    ``track`` needs ``account``.  Browsers and accounts seen together belong to
    one person, and so does all that a chain of them joins.  A person is named
    by the smallest of its browsers.  Blank values name nobody; a browser
    without an account is a person of its own.
    """
    account = F.when(~is_blank("account"), F.col("account"))
    seen = stored(track.where(~is_blank("guid")).select("guid", account.alias("account")).distinct(), "identities")
    # Each account links its browsers to the smallest one, so there is no need for nodes of its own.
    first = stored(seen.where("account IS NOT NULL").groupBy("account").agg(F.min("guid").alias("first")), "accounts")
    people = stored(lowest_reachable(seen.join(first, "account").select(F.col("guid").alias("a"), F.col("first").alias("b"))),
                    "people")

    def person(df: DataFrame, guid: str) -> DataFrame:
        return df.join(people, df[guid] == people.node, "left").withColumn("person_id", F.coalesce("lowest", guid))

    guids = person(seen.select("guid").distinct(), "guid").select("guid", "person_id")
    sizes = guids.groupBy("person_id").agg(F.count("*").alias("person_guids"))
    accounts = person(first, "first").groupBy("person_id").agg(F.count("*").alias("person_accounts"))
    return (guids.join(sizes, "person_id").join(accounts, "person_id", "left")
            .select("guid", "person_id", "person_guids", F.coalesce("person_accounts", F.lit(0)).alias("person_accounts")))


def manager_teams(emp: DataFrame) -> DataFrame:
    """Staff below every manager at any depth: ``manager, direct_staff, all_staff, payroll``.

    Known ways are joined end to end, so the rounds grow with the logarithm of
    the depth.  Nobody is below themselves, also where managers run in a circle.
    Repeated rows count once; ``payroll`` is NULL if no salary is known.
    """
    staff = stored(emp.dropDuplicates(["empno"]).select("empno", "mgr", "sal"), "staff")
    links = staff.where("mgr IS NOT NULL").select(F.col("mgr").cast("long").alias("manager"), F.col("empno").cast("long").alias("staff"))
    below, known, size = links, -1, links.count()
    while size > known:
        further = below.select(F.col("manager").alias("staff"), F.col("staff").alias("last"))
        longer = below.join(further, "staff").select("manager", F.col("last").alias("staff"))
        below = stored(below.union(longer).distinct(), "teams")
        known, size = size, below.count()
    direct = links.groupBy("manager").agg(F.count_if(F.col("manager") != F.col("staff")).alias("direct_staff"))
    teams = (below.where("manager != staff").join(staff, F.col("staff") == F.col("empno"))
             .groupBy("manager").agg(F.count("*").alias("all_staff"), F.sum("sal").cast("double").alias("payroll")))
    return direct.join(teams, "manager", "left").select(
        "manager", "direct_staff", F.coalesce("all_staff", F.lit(0)).alias("all_staff"), "payroll")
