"""Document fingerprints from word chains behind common words (SpotSigs).

Prose is full of common words, while menus and boilerplate have few, so the content words that follow common ones mark a
document's own text. A fingerprint is the set of those chains, hashed. Near-duplicates are found among fingerprints of
similar length that share a rare chain. Texts that share one are compared in blocks, so that many similar texts yield
their numbers of links and not a row for each link. Only built-in column functions are used.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partner_ledger.llm.components import connected_components, kept
from partner_ledger.llm.texts import narrowed

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "for", "in", "is", "of", "on", "that", "the", "to", "was", "with",
    "auf", "das", "der", "die", "ein", "mit", "und", "von", "zu",
    "dans", "de", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "un", "une",
    "con", "del", "el", "los", "no", "por", "se", "y",
)
NEIGHBOURHOOD = 500
MOST_NEIGHBOURHOODS = 20_000
SAMPLED_SETS = 20_000
COMMON_ELEMENTS = 500
BAND_STEPS = 4
BLOCK_SETS = 250
DRAWN_PER_BORDER = 20
NO_ID = -(1 << 63)

#: The weight of an item stands in its last 24 bits.
WEIGHT = (1 << 24) - 1
#: How many elements two sets share, or a negative number if the item at which they meet is not the first that they share.
SHARED = f"""aggregate(array_intersect(one.items, other.items), 0L, (total, x) ->
    if(total = 0 AND x <> item, -1L << 40, total + (x & {WEIGHT})))"""
#: For each of the ``members`` of a group: its own place, then the places of those that are similar to it.
NEAR = """transform(members, (one, i) -> concat(array(i), filter(sequence(0, size(members) - 1), j -> i <> j AND exists(
    array(members[j]), other -> (one.home OR other.home) AND (low = high OR one.block <> other.block)
    AND (one.items[0] = item OR one.items[0] <> other.items[0])
    AND least(one.left, other.left) >= (one.n + other.n) * {similarity} / (1 + {similarity}) - 1e-6
    AND exists(array({shared}), shared -> shared >= ({similarity} - 1e-12) * (one.n + other.n - shared))))))"""
#: The first place that can be reached from each place of a group. Each member joins what it and its links have reached.
ROOTS = """aggregate(near, sequence(0, size(near) - 1), (roots, places) -> if(size(places) = 1, roots, aggregate(
    array(array_distinct(transform(places, place -> roots[place]))), roots, (roots, met) -> if(size(met) = 1, roots,
    transform(roots, root -> if(array_contains(met, root), array_min(met), root))))))"""

#: A common word between blanks, perhaps with punctuation behind it, or punctuation alone, as in tables. Most words are
#: too long to be tried.
ANCHOR = f"(?=[^ ]{{1,7}} )(?:{'|'.join(ANCHORS)})?[^ \\p{{L}}]{{0,3}}(?= )"
CHAIN = f" {ANCHOR}(?! {ANCHOR})(?= ([^ ]++ (?:{ANCHOR} )?[^ ]++))"


def signatures(text: Column) -> Column:
    """The distinct hashed chains of a text, sorted: two words after each run of common ones, between blanks.

    The text as a whole is one more signature, so no set is empty, and texts without chains agree only if equal.
    """
    return _hashed(F.concat(_chains(text), F.array(text)))


def _chains(text: Column) -> Column:
    # Tabs and line breaks separate words like blanks; carriage returns go.
    return F.regexp_extract_all(F.translate(F.lower(text), "\t\n\v\f\r", "    "), F.lit(CHAIN), F.lit(1))


def _hashed(strings: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(strings, lambda string: F.hash(string))))


def without_whole(own: Column, text: Column) -> Column:
    """A text's signatures without the one for the text as a whole, unless it is the only one."""
    return F.when(F.size(own) > 1, F.array_remove(own, F.hash(text))).otherwise(own)


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two sets of signatures, neither of them empty."""
    shared = F.size(F.array_intersect(one, other))
    return shared / (F.size(one) + F.size(other) - shared)


def common_elements(sets: DataFrame) -> list[int]:
    """The elements that most of the sets ``own`` hold, the most frequent last. ``sets`` is a sample."""
    top = sets.select(F.explode("own").alias("element")).groupBy("element").count().where("count > 2").orderBy(
        F.desc("count"), "element").limit(COMMON_ELEMENTS)
    return [row.element for row in top.collect()][::-1]


def compared(sets: DataFrame, similarity: float, common: list[int]) -> DataFrame:
    """Groups of sets (``members``), and for each member the places of those ``near`` it, its own first.

    All sets have their elements in one order: rare ones first, ``common`` ones last. Then two similar sets share one among
    their first few, so only sets that do are compared. Elements that only one set has are counted but never sent, and
    elements that just the same sets have are one item with a weight. The sets with an item are dealt to bands of set
    length. A set also visits the next band if a set there may be similar; so each pair meets in the longer set's band,
    where one of them is at ``home``. Large groups are dealt to blocks, and each two blocks meet in a group of their own.
    A pair counts only where it shares its first item, so each is found once.
    """
    common = F.array(*map(F.lit, common)).cast("array<int>")
    n, width = F.size("own"), -BAND_STEPS * math.log(similarity)
    home, last = (F.floor(F.log(size) / width + 1e-9).cast("int") for size in (n, n / similarity + 1e-6))
    holders = Window.partitionBy("element")
    rare = sets.select("key", F.explode(F.array_except("own", common)).alias("element")).select(
        "key", F.count("*").over(holders).alias("holders"), F.bit_xor(F.xxhash64("key")).over(holders).alias("item")).where(
        "holders > 1").repartition("key").groupBy("key", "holders", "item").agg(F.count("*").alias("weight"))
    rare = rare.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("holders", "item", "weight"))).alias("rare"))
    items = F.concat(F.expr(f"coalesce(transform(rare, x -> x.item & ~{WEIGHT}L | x.weight), array())"),
                     F.expr(f"transform(common, x -> xxhash64(x) & ~{WEIGHT}L | 1L)"))
    # An item is among the first ones as long as enough elements are left from it on.
    first = F.expr(f"""aggregate(items, struct(aggregate(items, 0L, (total, x) -> total + (x & {WEIGHT})) AS left, 0 AS first),
        (state, x) -> struct(state.left - (x & {WEIGHT}) AS left,
        state.first + int(state.left >= n * {similarity} - 1e-9) AS first), state -> state.first)""")
    ordered = kept(sets.select("key", n.alias("n"), F.array(home, last).alias("bands"), F.array_intersect(
        common, "own").alias("common")).join(rare, "key", "left").select("key", "n", "bands", items.alias("items")).withColumn(
        "first", first).where("first > 0"))
    total = F.expr(f"aggregate(items, 0L, (total, x) -> total + (x & {WEIGHT}))")
    index = ordered.select("key", "bands", total.alias("total"), F.posexplode(F.expr("slice(items, 1, first)")).alias(
        "at", "item")).withColumn("left", F.expr(
            f"total + (item & {WEIGHT}) - sum(item & {WEIGHT}) OVER (PARTITION BY key ORDER BY at)")).select(
        "key", "item", "left", F.col("bands")[0].alias("home"), F.explode(F.array_distinct("bands")).alias("band")).withColumn(
        "size", F.count("*").over(Window.partitionBy("item", "band"))).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_SETS)
    dealt = index.withColumn("block", F.pmod(F.xxhash64("key"), blocks)).select(
        "key", "item", "left", "band", "block", (F.col("home") == F.col("band")).alias("home"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    # Comparing takes far longer than its few bytes suggest, so the number of tasks is given.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = dealt.join(ordered.select("key", "n", "items"), "key").withColumns({
        "low": F.least("block", "other"), "high": F.greatest("block", "other")}).repartition(
        tasks, "item", "band", "low", "high").groupBy("item", "band", "low", "high").agg(
        F.collect_list(F.struct("key", "n", "left", "home", "block", "items")).alias("members"))
    return groups.select("members", F.expr(NEAR.format(similarity=similarity, shared=SHARED)).alias("near"))


def similar_sets(sets: DataFrame, similarity: float, common: list[int]) -> DataFrame:
    """The pairs ``a``, ``b`` of ``key`` whose sets ``own`` have at least this Jaccard similarity; every one is found.

    ``sets`` has one row per key, and no set is empty. Any list of ``common`` elements gives the same pairs; a good one
    makes few sets meet. A group of n similar sets has about n x n pairs; ``linked_sets`` only counts them.
    """
    return compared(sets, similarity, common).select("members", F.explode_outer("near").alias("near")).select(
        "members", F.col("near")[0].alias("a"), F.explode("near").alias("b")).where("a < b").selectExpr(
        "members[a].key AS a", "members[b].key AS b")


def linked_sets(sets: DataFrame, similarity: float, common: list[int]) -> DataFrame:
    """How many pairs of ``similar_sets`` does each set belong to? The pairs themselves are not made.

    A ``key`` has a row for each group in which it has links, so ``n_links`` is to be added up. ``root`` is a key that can be
    reached through links; the pairs of ``key`` and ``root`` connect the same sets as all links do.
    """
    rows = compared(sets, similarity, common).select("members.key", F.expr("transform(near, x -> size(x) - 1L)").alias(
        "n_links"), F.expr(ROOTS).alias("root"))
    return rows.select("key", F.explode_outer(F.arrays_zip("key", "n_links", "root")).alias("row")).where(
        "row.n_links > 0").selectExpr("row.key", "row.n_links", "key[row.root] AS root")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``component_id`` and ``n_links``.

    Documents with the same chains form a class, named by its smallest id, and are compared once. ``n_links`` is the
    number of other classes that are similar, and ``component_id`` the smallest id reachable through such links. Texts
    without chains are alike only if equal. Null texts count as empty. Null ids are kept, but name no class.
    """
    return _classified(docs, similarity, text, doc_id).drop("hash")


def _classified(docs: DataFrame, similarity: float = 0.8, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``near_duplicates``, with the ``hash`` of the text."""
    rows = narrowed(docs, doc_id=doc_id, text=text).withColumn("text", F.coalesce("text", F.lit("")))
    own = without_whole(signatures(F.col("text")), F.col("text"))
    marked = rows.select("doc_id", F.xxhash64("text").alias("hash"), own.alias("own")).withColumn("key", F.xxhash64("own"))
    classes = kept(marked.groupBy("key").agg(F.min("doc_id").alias("class_id"), F.any_value("own").alias("own")))
    every = max(1, classes.count() // SAMPLED_SETS)
    common = common_elements(classes.where(F.pmod("key", F.lit(every)) == 0))
    links = kept(linked_sets(classes, similarity, common))
    counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    reached = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed(
        "node", "key")
    known = classes.select("key", "class_id").join(reached, "key", "left").join(counts, "key", "left").withColumns(
        {"component": F.coalesce("component", "key"), "n_links": F.coalesce("n_links", F.lit(0))})
    names = known.groupBy("component").agg(F.min("class_id").alias("component_id"))
    return marked.select("doc_id", "hash", "key").join(known.join(names, "component"), "key").select(
        "doc_id", "hash", "class_id", "component_id", "n_links")


def printed(found: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(found, lambda s: F.right(F.lpad(F.hex(s), 16, "0"), F.lit(8))), "")


def borders(places: DataFrame) -> list[int]:
    """Some of the ``place`` numbers, in order, that divide the rows into neighbourhoods of about equal size.

    The least and the greatest are among them. There are about as many as rows over ``NEIGHBOURHOOD``, but no more than
    about ``MOST_NEIGHBOURHOODS``; for each, ``DRAWN_PER_BORDER`` places are looked at.
    """
    count, least, greatest = places.agg(F.count("*"), F.min("place"), F.max("place")).first()
    if not count:
        return [0]
    every = max(1, max(NEIGHBOURHOOD, count // MOST_NEIGHBOURHOODS) // DRAWN_PER_BORDER)
    drawn = places.where(F.pmod(F.xxhash64("place"), F.lit(every)) == 0).toArrow()["place"].to_numpy()
    step = max(1, max(NEIGHBOURHOOD, count // MOST_NEIGHBOURHOODS) // every)
    return sorted({least, greatest, *np.sort(drawn)[::step].tolist()})


def below(borders: list[int], place: Column) -> Column:
    """How many of the borders are smaller, by binary search."""
    known, steps = F.lit(np.array(borders)), [1 << bit for bit in reversed(range(len(borders).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(known, at + step - 1) < place, at + step).otherwise(at))


def with_next(docs: DataFrame, facts: DataFrame | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text`` and its signatures ``own``, ``next_text`` and ``next_own`` of the next smaller id, and ``fact``.

    The document with the greatest id follows the one with the smallest. ``facts`` (``doc_id``, ``hash`` of the text and
    ``fact``), if given, has one small row for each document; it travels with the texts, which are exchanged only once.

    Null texts count as empty, null ids as the smallest, and rows with one id follow each other by their texts' hashes. Ids
    are dealt to neighbourhoods that are ordered each on its own. A neighbourhood ends with its border's row, which
    also visits the next one, so that every row meets its follower.
    """
    rows = narrowed(docs, doc_id=doc_id, text=text).withColumns({
        "text": F.coalesce("text", F.lit("")), "place": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))})
    edges = borders(rows.select("place"))
    hood = below(edges, F.col("place"))
    visits = F.when(F.get(F.lit(np.array(edges)), hood) == F.col("place"), F.array(hood, (hood + 1) % len(edges)))
    rows = rows.withColumn("hash", F.xxhash64("text")).select("*", F.posexplode(F.coalesce(visits, F.array(hood))).alias(
        "guest", "hood"))
    if facts is None:
        facts = rows.sparkSession.createDataFrame([], "doc_id long, hash long, fact string")
    notes = facts.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))).select(
        "place", "hash", "fact", F.lit(0).alias("guest"), below(edges, F.col("place")).alias("hood"))
    dealt = rows.unionByName(notes, allowMissingColumns=True).repartition("hood").withColumn(
        "own", F.when(F.col("text").isNotNull(), signatures(F.col("text"))))
    order = "PARTITION BY hood ORDER BY guest, place DESC, hash DESC, text IS NOT NULL"
    return dealt.select(
        "doc_id", "text", "own", "guest", F.expr(f"lead(text) IGNORE NULLS OVER ({order})").alias("next_text"),
        F.expr(f"lead(own) IGNORE NULLS OVER ({order})").alias("next_own"),
        F.expr(f"last(fact) IGNORE NULLS OVER ({order} ROWS UNBOUNDED PRECEDING)").alias("fact")).where(
        "guest = 0 AND text IS NOT NULL").drop("guest")


def edit_report(docs: DataFrame) -> DataFrame:
    """How alike are each document's fingerprint, that of an edited copy, and that of the next document? And which
    documents of the whole table are near-duplicates of it?

    In the edited copy, the next document's beginning replaces the second half of the text. ``class_id``,
    ``component_id`` and ``n_links`` are those of ``near_duplicates``.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    found = _classified(docs).select("doc_id", "hash", F.struct("class_id", "component_id", "n_links").alias("fact"))
    rows = with_next(docs, found).withColumn("edited", edited).withColumn("changed", signatures(F.col("edited")))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("own")).alias("fingerprint"), printed(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"), "fact.*")
