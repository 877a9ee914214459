"""Document fingerprints by consistent weighted sampling, in SQL expressions only.

A document is a set of terms (runs of five words), each weighted by how often
it occurs.  For every term, gamma and uniform variates drawn from its hash
turn the weight into an arrival value and a step, the same in every document
where term and weight are the same.  Terms are dealt to slots by hash and
each slot keeps the term that arrives first, with its step: a consistent
weighted sample.  Two documents agree in a slot with a probability equal to
the generalised Jaccard similarity (shared weight over joint weight) of what
falls into it, so the share of equal slots estimates the similarity of the
documents at the cost of one evaluation per term.  A frequent term is dealt
out in pieces, the first two occurrences, the next two and so on: shared
and joint weight add up over the pieces, and no single slot decides over all
of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SLOTS = 64
#: Occurrences of a term that compete as one.
PIECE = 2
#: Ranges of doc_id that neighbours are looked up in; each is sorted by one task.
RANGES = 512
_WORD = r"[^\\x20\\x09-\\x0D]+"


def terms(text: str, words: int = SHINGLE_WORDS) -> str:
    """SQL for the term hashes of a text; one with fewer words than a term is one term, a blank one has none."""
    run = ", ".join(f"w[i + {k}]" for k in range(1, words))
    return (f"flatten(transform(array(regexp_extract_all({text}, '{_WORD}', 0)), w -> case "
            f"when size(w) >= {words} then transform(slice(w, 1, size(w) - {words - 1}), (x, i) -> xxhash64(x, {run})) "
            "when size(w) > 0 then array(xxhash64(w)) else array() end))")


def _uniform(k: int) -> str:
    """A uniform variate in (0, 1) for a term: its k-th."""
    return f"((shiftrightunsigned(xxhash64(term, {k}), 11) + 0.5d) / 9007199254740992d)"


def sampled(weighted: DataFrame, keys: list[str], slots: int = SLOTS) -> DataFrame:
    """``keys, samples`` from ``keys, term, weight``: one number per filled slot, sorted.

    A number holds the slot above 32 bits of hash.  A null term fills none.

    With r and c from Gamma(2, 1) and b uniform, a term of weight w takes
    the step t = floor(ln w / r + b) and arrives at c / exp(r (t - b) + r).
    """
    drawn = (weighted.selectExpr(*keys, "term", "ln(weight) lw", f"-ln({_uniform(1)} * {_uniform(2)}) r",
                                 f"ln(-ln({_uniform(3)} * {_uniform(4)})) lc", f"{_uniform(5)} b")
             .selectExpr(*keys, "term", "r", "lc", "b", "floor(lw / r + b) t")
             .selectExpr(*keys, f"cast(pmod(term, {slots}) as int) slot",
                         # The logarithm of the arrival in the upper bits, the sample's hash in the lower ones.
                         "shiftleft(cast((greatest(least(lc - r * (t - b) - r, 60d), -60d) + 64d) * 16777216d as long), 32)"
                         " | (xxhash64(term, t) & 4294967295L) first"))
    return (drawn.groupBy(*keys, "slot").agg(F.min("first").alias("first")).groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(shiftleft(cast(slot as long), 32) | (first & 4294967295L)))").alias("samples")))


def pieces(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, term, weight`` with every term of more than ``PIECE`` occurrences cut into terms of its own."""
    return (weighted.selectExpr(*keys, "term", "weight", f"explode(sequence(0, cast((weight - 1) div {PIECE} as int))) k")
            .selectExpr(*keys, "case when k = 0 or term is null then term else xxhash64(term, k) end term",
                        f"least(weight - {PIECE} * k, {PIECE}) weight"))


def likeness(a: str, b: str) -> str:
    """SQL for the share of equal samples among the slots that either side fills; 1 if both are empty."""
    filled = "transform({}, s -> shiftright(s, 32))"
    return (f"case when size({a}) = 0 and size({b}) = 0 then 1d else cast(size(array_intersect({a}, {b})) as double) / "
            f"size(array_union({filled.format(a)}, {filled.format(b)})) end")


def fingerprint_documents(docs: DataFrame, slots: int = SLOTS, ranges: int = RANGES) -> DataFrame:
    """Fingerprints of every row of ``docs (doc_id, text)`` and of its edited text.

    The edited text has its last third (in code points, rounded down)
    replaced by the beginning of the next document in descending order of
    doc_id; the last is followed by the first.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last two estimate the similarity to the edited text and
    to the next document, from 0 to 1.

    Texts travel once, to tasks that each hold ranges of doc_id; the first
    document after each range is sent along, so nothing is ordered in one
    task.  Null texts count as empty; empty and blank texts have an empty
    fingerprint, and two of them have likeness 1.  Rows with equal doc_id
    are ordered by text and each is returned; a null doc_id comes last.
    Other columns are ignored; an empty table gives an empty result, and a
    single document is its own next one.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(cast(text as string), '') text")
    edges = texts.where("doc_id is not null").approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges)
    borders = ", ".join(f"{int(x)}L" for x in sorted(set(edges))) or "0L"
    # Range numbers rise as doc_id falls; `borders` has fewer than `ranges` entries.
    n = len(set(edges)) + 1
    placed = texts.withColumn("part", F.expr(
        f"case when doc_id is null then {n} else {n} - 1 - size(filter(array({borders}), x -> x < doc_id)) end"))
    heads = placed.groupBy("part").agg(F.max("doc_id").alias("head")).orderBy("part").collect()
    # After the last document of each range comes the first of the following one: at most `ranges` rows.
    after = [(heads[(k + 1) % len(heads)]["head"], row["part"]) for k, row in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(after, "head long, guest_part int")
    sent = (texts.join(F.broadcast(guests), F.expr("doc_id <=> head")).selectExpr("doc_id", "text", "guest_part part", "true guest"))
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    rows = placed.selectExpr("doc_id", "text", "part", "false guest").unionByName(sent).repartition(spread, "part")
    order = "over (partition by part order by guest, doc_id desc nulls last, text)"
    paired = rows.selectExpr("part", f"row_number() {order} at", "guest", "doc_id", "text", f"coalesce(lead(text) {order}, '') next")
    both = (paired.withColumn("edited", F.expr(
        "concat(substring(text, 1, char_length(text) - cast(char_length(text) div 3 as int)), "
        "substring(next, 1, cast(char_length(text) div 3 as int)))"))
        .selectExpr("part", "at", "guest", "doc_id", "char_length(text) n_chars",
                    "explode(array(struct(text, cast(null as binary) digest), struct(edited as text, unhex(sha2(edited, 256)) digest))) v")
        .where("not (guest and v.digest is not null)"))
    # All groups from here on lie within one range, so they need no further exchange; what is known
    # of a document travels in the keys, which saves joining it back.
    keys = ["part", "at", "guest", "doc_id", "n_chars"]
    found = both.selectExpr(*keys, "v.digest", f"explode_outer({terms('v.text')}) term")
    weighted = found.groupBy(*keys, "digest", "term").agg(F.count("*").alias("weight"))
    samples = sampled(pieces(weighted, [*keys, "digest"]), [*keys, "digest"], slots)
    wide = samples.groupBy(*keys).agg(
        F.max("digest").alias("digest"),
        F.first(F.expr("case when digest is null then samples end"), True).alias("own"),
        F.first(F.expr("case when digest is not null then samples end"), True).alias("edited"))
    near = wide.selectExpr("*", "lead(own) over (partition by part order by at) next_own").where("not guest")
    return near.selectExpr(
        "doc_id", "cast(n_chars as long) n_chars", "lower(hex(digest)) edited_sha256",
        *[f"array_join(transform({x}, s -> lower(hex(s))), ' ') {name}"
          for x, name in (("own", "fingerprint"), ("edited", "edited_fingerprint"))],
        f"{likeness('own', 'edited')} near_edited", f"{likeness('own', 'next_own')} near_next")
