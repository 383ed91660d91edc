"""Documents whose word shingles overlap, joined exactly by Jaccard similarity.

The join is a grouped prefix join. Two sets that are similar enough must share
one of the first elements of each, if both are put in one order; rare shingles
come first, so few documents meet. Documents with the same prefix and size form
one group; groups are paired and filtered, and only then are their members
compared element by element.

Three things keep large groups of copies cheap without losing a link:

* Equal sets are one member, however many documents have them.
* Documents with too few shingles in common with the rest of the corpus cannot
  have a partner and are passed over.
* Only links that connect something new are looked for. First every group is
  compared with one hub for each shared element; then only pairs that the hubs
  have left in different components are compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components
from loanbook.llm.counting import PACKED, frequency_table, look_up, packed
from loanbook.llm.text import WordHashes, documents_only, input_bytes, map_documents, mix, parts_for, shingles, words_of
from loanbook.session import materialize

#: Bytes of the table of shared shingles, at most; it is sent to every task.
MOST_CELLS = 1 << 27

#: Ids of sets to verify are sent to every task up to this number, 8 bytes each; more meet the sets by a shuffle.
MOST_SENT_SETS = 1_000_000

MEMBERS = ("doc_id bigint, n_shingles bigint, set_id bigint, group_id bigint, "
           "keys array<bigint>, places array<int>, elements binary")
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("group_id", pa.int64()),
                    ("keys", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("elements", pa.binary())])


def shingle_sets(texts: list[bytes], hashes: WordHashes, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    return [np.unique(shingles(hashes.of(words_of(t)), width)) for t in texts]


def least_common(n: int, percent: int) -> int:
    """Fewest elements that a set of ``n`` shares with any similar set."""
    return -(-percent * n // 100)


def _members(docs: DataFrame, table, width: int, percent: int) -> DataFrame:
    """Every document with its set's identity. A set that can have a partner
    also carries its prefix and its elements, once for each task."""
    def describe(runs):
        hashes, sent = WordHashes(), set()
        for ids, texts in runs:
            rows = {name: [] for name in _ARROW.names}
            for doc_id, elements in zip(ids.to_pylist(), shingle_sets(texts, hashes, width)):
                n = len(elements)
                row = [doc_id, n, None, None, None, None, None]
                if n:
                    row[2] = int(mix(mix(elements).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0])
                    levels = look_up(table.value, elements)
                    if row[2] not in sent and np.count_nonzero(levels) >= least_common(n, percent):
                        sent.add(row[2])
                        order = np.argsort((levels.astype(np.uint64) << np.uint64(56)) | (elements >> np.uint64(8)), kind="stable")
                        prefix = order[:n - least_common(n, percent) + 1]
                        shared = np.flatnonzero(levels[prefix])
                        row[3] = xxhash.xxh3_64_intdigest(elements[prefix].tobytes(), n) - (1 << 63)
                        row[4] = elements[prefix[shared]].view(np.int64)
                        row[5], row[6] = shared.astype(np.int32), elements.tobytes()
                for name, value in zip(_ARROW.names, row):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=_ARROW)

    return map_documents(docs, describe, MEMBERS)


def _may_match(percent: int, n1: Column, place1: Column, n2: Column, place2: Column) -> Column:
    """Whether two sets can be similar, given their sizes and where in each
    order they share their first element."""
    return (100 * F.least(n1, n2) >= percent * F.greatest(n1, n2)) & \
        ((100 + percent) * F.least(n1 - place1, n2 - place2) >= percent * (n1 + n2))


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Of pairs of sets ``a``, ``b`` those that are similar."""
    wanted = materialize(pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct(),
                         "sets-to-verify")
    if wanted.count() <= MOST_SENT_SETS:
        wanted = F.broadcast(wanted)  # so that elements of other sets stay where they are
    elements = members.where("elements is not null").select("set_id", "elements").join(wanted, "set_id", "left_semi") \
        .dropDuplicates(["set_id"])

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(elements.select(F.col("set_id").alias("a"), F.col("elements").alias("x")), "a") \
        .join(elements.select(F.col("set_id").alias("b"), F.col("elements").alias("y")), "b") \
        .select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _set_links(members: DataFrame, percent: int) -> DataFrame:
    """``node``, ``component`` of all sets that are linked with another set."""
    sets = materialize(members.where("keys is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.first("group_id").alias("group_id"),
        F.first("keys").alias("keys"), F.first("places").alias("places")), "shingle-sets")
    in_group = sets.select("group_id", "set_id")
    groups = sets.groupBy("group_id").agg(F.first("n").alias("n"), F.first("keys").alias("keys"),
                                          F.first("places").alias("places"), F.min("set_id").alias("first_set"))
    postings = groups.select("group_id", "n", "first_set", F.explode(F.arrays_zip("keys", "places")).alias("e")) \
        .select("group_id", "n", "first_set", F.col("e.keys").alias("key"), F.col("e.places").alias("place"))
    hubs = postings.groupBy("key").agg(F.count("*").alias("met"), F.min(F.struct("place", "group_id", "n", "first_set")).alias("hub")) \
        .where("met > 1").select("key", F.col("hub.place").alias("hub_place"), F.col("hub.group_id").alias("hub_group"),
                                 F.col("hub.n").alias("hub_n"), F.col("hub.first_set").alias("hub_set"))
    met = materialize(postings.join(hubs, "key"), "shared-prefixes")

    # Each group against the hubs it meets, and the members of a group against its first one.
    with_hub = met.where((F.col("group_id") != F.col("hub_group"))
                         & _may_match(percent, F.col("n"), F.col("place"), F.col("hub_n"), F.col("hub_place"))) \
        .select("group_id", F.col("hub_set").alias("a")).distinct().join(in_group, "group_id")
    own_first = groups.select("group_id", F.col("first_set").alias("a")).join(in_group, "group_id")
    pairs = with_hub.unionByName(own_first).select("a", F.col("set_id").alias("b")).where("a != b").distinct()
    links = connected_components(_verified(materialize(pairs, "hub-pairs"), members, percent))
    linked = materialize(links, "hub-components")

    # What the hubs left apart: group pairs whose members are not all in one component.
    labelled = sets.select("group_id", "set_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("group_id", "set_id", F.coalesce("component", "set_id").alias("component"))
    spans = labelled.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    hub_of = labelled.select(F.col("set_id").alias("hub_set"), F.col("component").alias("main"))
    marked = materialize(met.select("key", "group_id", "n", "place", "hub_set").join(spans, "group_id")
                         .join(hub_of, "hub_set").drop("hub_set"), "labelled-prefixes")
    apart = marked.where("low != main or high != main").drop("main")
    other = marked.select("key", *(F.col(c).alias(f"{c}_2") for c in ("group_id", "n", "place", "low", "high")))
    left = apart.join(other, "key").where(
        (F.col("group_id") != F.col("group_id_2")) & (F.least("low", "low_2") != F.greatest("high", "high_2"))
        & _may_match(percent, F.col("n"), F.col("place"), F.col("n_2"), F.col("place_2"))) \
        .select(F.least("group_id", "group_id_2").alias("g"), F.greatest("group_id", "group_id_2").alias("h"))
    left = left.unionByName(spans.where("low != high").select(F.col("group_id").alias("g"), F.col("group_id").alias("h"))).distinct()
    member = {s: labelled.select(F.col("group_id").alias(s), F.col("set_id").alias(x), F.col("component").alias(f"c{x}"))
              for s, x in (("g", "a"), ("h", "b"))}
    rest = materialize(left.join(member["g"], "g").join(member["h"], "h").where("ca != cb")
                       .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "remaining-pairs")
    more = materialize(_verified(rest, members, percent), "remaining-links")
    if more.isEmpty():
        return linked
    return connected_components(more.unionByName(linked.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths.

    Returns for each row ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to, its own included. Words are what stands
    between ASCII white space, with A-Z in lower case. A text with fewer words
    is one shingle; NULL texts and texts without words have no shingles and no
    links. Repeated rows are linked like copies; a NULL id takes part but never
    names a component unless all its ids are NULL; other columns are ignored."""
    texts = documents_only(docs, id_col, text_col)
    parts = parts_for(docs, 4 << 20)
    cells = min(MOST_CELLS, max(1 << 20, 1 << (input_bytes(docs) // 16).bit_length()))

    def all_shingles(runs):
        hashes = WordHashes()
        return packed((s for _, texts in runs for s in shingle_sets(texts, hashes, width)), parts)

    table = docs.sparkSession.sparkContext.broadcast(
        frequency_table(map_documents(texts, all_shingles, PACKED), parts, cells))
    members = materialize(_members(texts, table, width, percent), "shingle-members")
    links = _set_links(members, percent).select(F.col("node").alias("set_id"), "component")
    filled = members.where("set_id is not null").select("doc_id", "n_shingles", "set_id")
    # One row for each set, so that many copies need not move to learn their component.
    sets = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id")).join(links, "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    first = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = sets.join(first, "component").select("set_id", "component_id")
    return filled.join(named, "set_id").select("doc_id", "n_shingles", "component_id").unionByName(
        members.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
