"""Personal data in texts: fixed formats, and identifiers found by the words before them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.stored import stored

MARK = "\x01"
EMAIL_NAME = "[A-Za-z0-9._%+-]"


class Kind(NamedTuple):
    """A format: its pattern, a test that is cheap and true for every text that holds it, and a test of each match.

    The patterns never try a start inside a run that an earlier start has
    covered, and never give back what a repetition has taken, so that very
    long runs take linear time.
    """

    name: str
    pattern: str
    may_hold: str
    valid: object


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


KINDS = [
    Kind("email", rf"(?:\G|(?<!{EMAIL_NAME})){EMAIL_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", lambda m: F.length(_digits(m)).between(12, 19) & F.call_function("luhn_check", _digits(m))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(9, 15)),
]
#: What may name a person or an account: six or more letters, digits, underscores and hyphens with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
#: Access keys and digests, hexadecimal with a letter: with the formats above they are the entities that contexts are learned from.
SEED = "^(?=[0-9]*+[A-Fa-f])(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"
FOUND = "identifier"
#: A candidate's context ends this many characters before it at most, and never within a word.
CONTEXT_CHARS = 256
#: Pieces of a text that are counted together; even, so that every run begins outside a match.
RUN = 256
SPANS = "array<struct<start:int,end:int,text:string,before:string>>"


def once(value: Column, use) -> Column:
    """`use(value)`, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, with code-point positions and the text just before each.

    The matches are fenced off with a control character; the text is then cut
    there, so that every second piece is a match. Positions add up the lengths
    of the pieces, first over runs of RUN pieces and then within each run: adding
    to one list for the whole text would copy it for every match.
    """
    clean = F.when(text.contains(MARK), F.translate(text, MARK, "\x02")).otherwise(text)
    pieces = F.split(F.regexp_replace(clean, f"({pattern})", f"{MARK}$1{MARK}"), MARK, -1)
    in_runs = lambda pieces: F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / RUN).cast("int")),
                                         lambda i: F.slice(pieces, i * RUN + 1, F.lit(RUN)))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"))
    tail = lambda before, more: F.substring(F.concat(before, more), -CONTEXT_CHARS, CONTEXT_CHARS)

    def skip(state: Column, run: Column) -> Column:
        end = state["at"] + F.aggregate(run, F.lit(0), lambda total, piece: total + F.length(piece))
        return F.struct(end.alias("at"), tail(state["last"], F.array_join(run, "")).alias("last"))

    starts = lambda runs: F.aggregate(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(first),
                                      lambda done, run: F.array_append(done, skip(F.element_at(done, -1), run)))
    begin = lambda s: F.struct(s["at"].alias("at"), F.lit(False).alias("hit"), s["last"].alias("last"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("text"), state["last"].alias("before"))
        return F.struct(end.alias("at"), (~state["hit"]).alias("hit"), tail(state["last"], piece).alias("last"),
                        F.when(state["hit"], F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    found = lambda runs: F.flatten(F.zip_with(runs, starts(runs), lambda run, s: F.aggregate(run, begin(s), step, lambda state: state["found"])))
    return once(once(pieces, in_runs), found)


def spans_of(text: Column, number: int) -> Column:
    """Valid matches of one format as (start, kind, end)."""
    kind = KINDS[number]
    valid = F.filter(matches(text, kind.pattern), lambda m: kind.valid(m["text"]))
    spans = F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")))
    held = text.contains(kind.may_hold) if kind.name == "email" else text.contains(kind.may_hold) & text.rlike("[0-9]")
    return F.when(held, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def base_spans(text: Column) -> Column:
    """All valid matches of the fixed formats, by start and kind."""
    return F.array_sort(F.concat(*[spans_of(text, number) for number in range(len(KINDS))]))


def contexts(before: Column) -> Column:
    """The last two words, and the last one alone if it names a value as in `key=` or `key: `, up to the candidate.

    Any other single word, such as "the", may stand before anything. Letters
    are lower-cased and digits 0; contexts that are not there are left out.
    """
    whole = F.when(F.length(before) == CONTEXT_CHARS, F.regexp_replace(before, r"^\S+", "")).otherwise(before)
    plain = F.regexp_replace(F.regexp_replace(F.lower(whole), "[0-9]", "0"), r"\s+", " ")
    last = [F.regexp_extract(plain, pattern, 1) for pattern in (r"(?:^| )([^ ]+ [^ ]+ ?+)$", r"""(?:^| )([^ ]*[^\W0_][^ ]*[=:]["'`(\[{<]*+ ?+)$""")]
    return F.filter(F.array(*last), lambda words: words != "")


def score_contexts(seen: DataFrame, rounds: int = 3) -> DataFrame:
    """(context, score, seeds): how surely each context announces an identifier.

    `seen` holds (context, instance, seed). Contexts and instances form a
    graph. A context scores the mean of its distinct instances, an instance
    that is no seed the chance that at least one of its contexts is right;
    seeds stay at one. Contexts of one word and of two come from the same places,
    so the higher chance of both counts, not their sum. The scores are passed
    back and forth `rounds` times.
    """
    edges = stored(seen.groupBy("context", "instance").agg(F.max("seed").alias("seed")), "contexts")
    two = F.col("context").rlike("[^ ] [^ ]")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for last in [False] * (rounds - 1) + [True]:
        means = scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("score"), F.count_if("seed").alias("seeds"))
        if last:
            return means
        wrong = edges.join(means.where("score > 0"), "context").groupBy("instance").agg(
            F.least(*[F.exp(F.sum(F.when(own, F.log(1 - F.col("score"))))) for own in (two, ~two)]).alias("wrong"))
        scored = edges.join(wrong, "instance", "left").select(
            "context", "instance", "seed", F.when(F.col("seed"), 1.0).otherwise(1 - F.coalesce("wrong", F.lit(1.0))).alias("score"))


def find_personal_data(docs: DataFrame, *, least: float = 0.8, seeds: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `text_key` and `spans` (start, kind, end) by start and kind.

    Kinds 0 to 3 are those of KINDS. Kind 4 are access keys and digests (SEED)
    wherever they stand, and identifiers of any other shape that follow words
    which announce identifiers elsewhere: contexts of at least `seeds` distinct
    seed entities with a score of at least `least`. They never overlap a span of
    a fixed format. Positions count code points, ends are exclusive. `text_key`
    is a hash of the text, which tells rows with the same id apart. Null texts
    are empty; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                       base_spans(text).alias("base"), F.when(text.rlike("[0-9]"), matches(text, CANDIDATE)).alias("maybe"))
    rows = stored(rows, "personal-data")
    maybe = rows.select("row", "base", F.explode("maybe").alias("m")).select(
        "row", F.struct("m.start", F.lit(len(KINDS)).alias("kind"), "m.end").alias("span"), F.col("m.text").alias("instance"),
        F.col("m.text").rlike(SEED).alias("key"), contexts(F.col("m.before")).alias("contexts"),
        F.exists("base", lambda b: (b["start"] < F.col("m.end")) & (b["end"] > F.col("m.start"))).alias("known"))
    placed = maybe.withColumn("context", F.explode("contexts"))
    sure = score_contexts(placed.select("context", "instance", (F.col("known") | F.col("key")).alias("seed")))
    sure = sure.where((F.col("score") >= least) & (F.col("seeds") >= seeds))
    announced = placed.where("not known and not key").join(sure, "context", "left_semi").select("row", "span")
    more = maybe.where("key and not known").select("row", "span").union(announced).groupBy("row").agg(F.collect_set("span").alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return rows.join(more, "row", "left").select(F.col("id").alias(id_col), "text_key", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS], F.lit(FOUND))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """`docs` with every found span replaced by its kind in angle brackets, such as `<email>`.

    Of overlapping spans the first is replaced. All other columns, null texts
    and texts without personal data stay as they are.
    """
    found = find_personal_data(docs, id_col=id_col, text_col=text_col, **limits).where(F.size("spans") > 0)
    found = found.select(F.col(id_col).alias("id"), "text_key", "spans").dropDuplicates(["id", "text_key"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text = F.col("doc")[text_col]
    names = F.array(*[F.lit(f"<{k.name}>") for k in KINDS], F.lit(f"<{FOUND}>"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        more = F.concat(state["parts"], F.array(F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.get(names, span["kind"])))
        new = span["start"] >= state["at"]
        return F.struct(F.when(new, span["end"]).otherwise(state["at"]).alias("at"), F.when(new, more).otherwise(state["parts"]).alias("parts"))

    masked = F.aggregate("spans", start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1)))
    joined = rows.join(found, F.col("doc")[id_col].eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_key")), "left")
    result = F.when(F.col("spans").isNull(), text).otherwise(masked)
    return joined.select(*[(result if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
