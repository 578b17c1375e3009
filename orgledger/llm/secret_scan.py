"""Find credentials in texts: by known forms, and by characters that look drawn at random.

A long run of letters and digits is read in the smallest encoding that fits it (hexadecimal, base 32
or base 64) and tested three times: whether all symbols are equally frequent (chi-squared), how often
it changes between the lower and the upper half of the alphabet (runs), and whether neighbouring
symbols depend on each other (serial correlation).  Random text passes with evenly spread
probabilities; ordinary text gathers near zero.  For each encoding and length, the runs above one half
therefore tell how many random ones to expect above any other threshold, and the lowest threshold is
taken at which ordinary runs make up no more than a stated share of what is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgledger.session import scratch_path

#: Known forms in the order of their names in results: name, pattern and least length of what a pattern's group holds.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs shorter than the least length would be dropped, so they are not gathered.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
_NAMES = [name for name, *_ in FORMS] + [RANDOM]
_BLOCK = 256
_BINS = 1000

_HEX = "0123456789abcdef"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = _UPPER + _UPPER.lower() + "0123456789"
#: Encodings from the smallest alphabet on: the runs that fit, and their symbols by value.
ENCODINGS = (
    (r"[0-9a-f]+", _HEX),
    (r"[0-9A-F]+", _HEX.upper()),
    (r"[A-Z2-7]+", _UPPER + "234567"),
    (r"[A-Za-z0-9+/]+", _WORD + "+/"),
    (r"[A-Za-z0-9_-]+", _WORD + "-_"),
)


def running_totals(numbers: Column) -> Column:
    """The sum up to and including each element, in blocks so that long arrays are not copied whole per element."""
    zero, none = F.lit(0).cast("bigint"), F.array().cast("array<bigint>")

    def add(found: Column, x: Column) -> Column:
        return F.concat(found, F.array(F.coalesce(F.try_element_at(found, F.lit(-1)), zero) + x))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: F.aggregate(F.slice(numbers, at, _BLOCK), none, add))
    last = F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), zero))
    ends = F.aggregate(last, none, add)
    return F.flatten(F.zip_with(blocks, F.zip_with(ends, last, lambda e, n: e - n), lambda b, before: F.transform(b, lambda x: x + before)))


def located(text: Column, pattern: str, found: Column) -> Column:
    """``array<struct<start, end, found>>``: where the matches ``found`` of a pattern stand, in code points, the end exclusive."""
    between = F.split(text, pattern, -1)
    sizes = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, m: (F.length(b) + F.length(m)).cast("bigint"))
    places = F.zip_with(
        running_totals(sizes), found, lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("found"))
    )
    return F.when(F.size(found) > 0, places).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,found:string>>"))


def _spread(z: Column) -> Column:
    """The two-sided probability of a standard normal value, by a logistic fit that is off by 0.0003 at most."""
    size = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(0.07056 * size * size * size + 1.5976 * size))


def _each(rows: Column, **fields) -> Column:
    """``rows`` with further fields, each a function of the row."""
    return F.transform(rows, lambda r: F.struct(r["start"], r["end"], r["run"], r["encoding"], *(f(r).alias(n) for n, f in fields.items())))


def randomness(runs: Column) -> Column:
    """``array<struct<start, end, group, p>>`` of the runs that fit an encoding.

    ``p`` is the probability that symbols drawn at random look less random than the run; ``group`` names
    its encoding and the power of two in its length.
    """
    alphabets = F.array(*[F.lit(symbols) for _, symbols in ENCODINGS])

    def encoding(run: Column) -> Column:
        fits = F.lit(None).cast("int")
        for i, (pattern, _) in reversed(list(enumerate(ENCODINGS))):
            fits = F.when(run.rlike(f"^(?:{pattern})$"), i).otherwise(fits)
        return fits

    bare = F.transform(runs, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.rtrim(m["found"], F.lit("=")).alias("run")))
    known = F.transform(bare, lambda r: F.struct(r["start"], r["end"], r["run"], encoding(r["run"]).alias("encoding")))
    known = F.filter(known, lambda r: r["encoding"].isNotNull())

    def values(r: Column) -> Column:
        return F.transform(F.split(r["run"], "(?<=.)(?=.)"), lambda c: F.instr(F.get(alphabets, r["encoding"]), c) - 1)

    def k(r: Column) -> Column:
        return F.length(F.get(alphabets, r["encoding"])).cast("double")

    def n(r: Column) -> Column:
        return F.length(r["run"]).cast("double")

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda sofar, x: sofar + x)

    def pairs(r: Column, work) -> Column:
        """The sum of ``work`` over neighbouring symbols."""
        last = F.size(r["values"]) - 1
        return total(F.zip_with(F.slice(r["values"], F.lit(1), last), F.slice(r["values"], F.lit(2), last), work))

    def uniform(r: Column) -> Column:
        counts = F.transform(F.array_distinct(r["values"]), lambda v: n(r) - F.size(F.array_remove(r["values"], v)))
        squares = total(F.transform(counts, lambda c: c * c))
        return (squares * k(r) / n(r) - n(r) - (k(r) - 1)) / F.sqrt(2 * (k(r) - 1) * (n(r) - 1) / n(r))

    def changes(r: Column) -> Column:
        seen = pairs(r, lambda a, b: F.when((a < k(r) / 2) != (b < k(r) / 2), 1.0).otherwise(0.0))
        return (2 * seen - (n(r) - 1)) / F.sqrt(n(r) - 1)

    def serial(r: Column) -> Column:
        middle = (k(r) - 1) / 2
        return pairs(r, lambda a, b: (a - middle) * (b - middle)) / ((k(r) * k(r) - 1) / 12 * F.sqrt(n(r) - 1))

    tested = _each(_each(known, values=values), uniform=uniform, changes=changes, serial=serial)
    # Fisher's sum of three tests has six degrees of freedom, whose tail is a finite sum.
    summed = _each(tested, half=lambda r: -(F.log(_spread(r["uniform"])) + F.log(_spread(r["changes"])) + F.log(_spread(r["serial"]))))
    group = lambda r: F.concat_ws(":", r["encoding"].cast("string"), F.floor(F.log2(F.length(r["run"]))).cast("string"))
    tail = lambda h: F.exp(-h) * (1 + h + h * h / 2)
    return F.transform(summed, lambda r: F.struct(r["start"], r["end"], group(r).alias("group"), tail(r["half"]).alias("p")))


def thresholds(runs: DataFrame, ordinary_share: float) -> dict[str, float]:
    """The lowest probability to report in each group of ``runs(group, p)``; groups without one are left out.

    Runs are counted in a thousand steps of probability per group, so little reaches the driver.
    """
    bins = runs.groupBy("group", F.least(F.floor(F.col("p") * _BINS), F.lit(_BINS - 1)).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy("group").orderBy(F.desc("bin")))
    random = 2 * F.sum(F.when(F.col("bin") >= _BINS // 2, F.col("n")).otherwise(0)).over(Window.partitionBy("group"))
    counted = bins.select("group", "bin", above.alias("above"), random.alias("random"))
    ordinary = F.col("above") - F.col("random") * (1 - F.col("bin") / _BINS)
    lowest = counted.where(ordinary <= ordinary_share * F.col("above")).groupBy("group").agg(F.min("bin").alias("bin"))
    return {r["group"]: max(r["bin"], 1) / _BINS for r in lowest.collect()}


def scan_secrets(docs: DataFrame, shortest: int = 20, ordinary_share: float = 0.05) -> DataFrame:
    """One row per document of ``docs(doc_id, text)``: ``doc_id`` and ``secrets``.

    ``secrets`` lists ``(start, kind, end)`` in code points by start, then by kind in the order assign,
    access, hex, random.  Known forms are always reported.  Random runs have ``shortest`` symbols or
    more; ``ordinary_share`` is the expected share of ordinary runs among those reported.  Null and
    empty texts have none, repeated rows are judged each, an empty table gives no rows.
    """
    patterns = [pattern for _, pattern, *_ in FORMS] + [rf"[A-Za-z0-9+/_-]{{{shortest},}}=*"]
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Each step uses the one before it several times, so it stays a projection of its own.
    rows = rows.select("*", *(F.regexp_extract_all("text", F.lit(p), 0).alias(f"m{i}") for i, p in enumerate(patterns)))
    rows = rows.select("doc_id", *(located(F.col("text"), p, F.col(f"m{i}")).alias(f"m{i}") for i, p in enumerate(patterns)))

    def known(kind: int) -> Column:
        _, pattern, group, least = FORMS[kind]
        places = F.filter(f"m{kind}", lambda m: F.length(F.regexp_extract(m["found"], pattern, group)) >= least)
        return F.transform(places, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    path = scratch_path(docs.sparkSession, "secret-places")
    runs = randomness(F.col(f"m{len(FORMS)}"))
    rows.select("doc_id", F.concat(*map(known, range(len(FORMS)))).alias("known"), runs.alias("runs")).write.parquet(path)
    places = docs.sparkSession.read.parquet(path)

    least = thresholds(places.select(F.inline("runs")).select("group", "p"), ordinary_share)
    limit = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else F.lit(None).cast("map<string,double>")
    random = F.filter("runs", lambda r: F.coalesce(r["p"] >= F.try_element_at(limit, r["group"]), F.lit(False)))
    added = F.transform(random, lambda r: F.struct(r["start"].alias("start"), F.lit(len(FORMS)).alias("kind"), r["end"].alias("end")))
    names = F.array(*map(F.lit, _NAMES))
    return places.select(
        "doc_id",
        F.transform(
            F.array_sort(F.concat("known", added)),
            lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")),
        ).alias("secrets"),
    )


def as_text(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
