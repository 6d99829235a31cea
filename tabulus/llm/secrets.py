"""Secrets in text: known forms, and strings that look random.

Known forms are found by pattern.  Other long strings of letters and digits are
tested for randomness in the alphabet they seem to be written in: chi-squared
for uniform use of the alphabet, runs above and below its middle, and serial
correlation of neighbours.  A string of ordinary text fails these tests.  As
many strings are tested, rejections are limited by the Benjamini-Hochberg rule,
separately per alphabet and length class, because short strings give the tests
little to go on and must not borrow confidence from long ones.

Everything is a projection over the text column, but for one small table of
counts by alphabet, length class and p-value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.llm.expressions import bind

#: Kind, pattern, the group whose length counts and its least length.
KNOWN = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Strings whose randomness is tested.
STRING = r"[A-Za-z0-9+/_-]{20,}"
#: They hold a digit and something else, so somewhere the two are neighbours.
MIXED = r"[0-9][A-Za-z+/_-]|[A-Za-z+/_-][0-9]"

#: Name, pattern and alphabet in order; the first that fits a string is taken.
ALPHABETS = [
    ("base16", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
STEPS = 40


def matches(text: Column, pattern: str, group: int, least: int, hint: str) -> Column:
    """``array<struct<start, end, value>>`` of the matches that are long enough.

    Offsets come from the lengths of the pieces between matches, in code
    points.  Only texts where ``hint`` is found are cut up.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(whole, lambda m: F.struct(F.length(m).alias("size"), m.alias("part")))
    if group:
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        sizes = F.zip_with(whole, parts, lambda m, part: F.struct(F.length(m).alias("size"), part.alias("part")))
    # There is one piece more than matches; the last one meets a NULL.
    rows = F.zip_with(sizes, F.split(text, pattern, -1), lambda m, gap: F.struct(F.length(gap).alias("gap"), m.alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done, row):
        start = done["at"] + row["gap"]
        end = start + row["match"]["size"]
        part = row["match"]["part"]
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part.alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(part) >= least, F.concat(done["out"], found)).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    return F.when(text.rlike(hint), F.aggregate(rows, start, add)["out"]).otherwise(none)


def normal_tail(z: Column) -> Column:
    """P(Z > z) by a logistic curve, within 0.0002 of the exact value."""
    z = F.greatest(F.least(z, F.lit(15.0)), F.lit(-15.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _chi_squared(t: Column) -> Column:
    """Tail probability of uniform use of the alphabet, cut into equal cells."""

    def part(total, cell):
        held = F.size(F.filter(t["ranks"], lambda r: F.floor(r * t["cells"] / t["size"]) == cell))
        # Symbols in this cell; cells may differ by one.
        symbols = F.ceil((cell + 1) * t["size"] / t["cells"]) - F.ceil(cell * t["size"] / t["cells"])
        return total + held * held * t["size"] / (t["n"] * symbols)

    df = t["cells"] - 1
    total = F.aggregate(F.sequence(F.lit(0), df), F.lit(0.0), part) - t["n"]
    # Wilson and Hilferty: the cube root of chi-squared is close to normal.
    return normal_tail((F.cbrt(F.greatest(total, F.lit(0.0)) / df) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))


def _runs(t: Column) -> Column:
    """Two-sided probability of the number of runs above and below the middle."""
    n, half = t["n"], t["size"] / 2
    changes = F.zip_with(F.slice(t["ranks"], 1, n - 1), F.slice(t["ranks"], 2, n - 1), lambda a, b: (a < half) != (b < half))
    counts = F.struct(
        F.size(F.filter(changes, lambda c: c)).alias("changes"),
        F.size(F.filter(t["ranks"], lambda r: r >= half)).cast("double").alias("up"),
    )

    def probability(c):
        both = 2 * c["up"] * (n - c["up"])
        spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1.0)), F.lit(1e-9)))
        return F.when(both == 0, 0.0).otherwise(2 * normal_tail(F.abs(c["changes"] - both / n) / spread))

    return bind(counts, probability)


def _serial(t: Column) -> Column:
    """Two-sided probability of the correlation between neighbours."""
    n, middle = t["n"], (t["size"] - 1) / 2
    total = F.aggregate(t["ranks"], F.lit(0.0), lambda s, r: s + (r - middle) * (r - middle))
    products = F.zip_with(F.slice(t["ranks"], 1, n - 1), F.slice(t["ranks"], 2, n - 1), lambda a, b: (a - middle) * (b - middle))
    shared = F.aggregate(products, F.lit(0.0), lambda s, p: s + p)
    return 2 * normal_tail(F.abs(shared / F.greatest(total, F.lit(1e-9))) * F.sqrt(n))


def randomness(value: Column) -> Column:
    """``struct<alphabet, p>``: how likely a random string looks this regular.

    The smallest of the three probabilities counts, times three.
    """
    choice = F.lit(None)
    for name, pattern, letters in reversed(ALPHABETS):
        text = F.translate(value, "-_", "+/") if name == "base64" else F.lower(value)
        kind = F.struct(F.lit(name).alias("alphabet"), F.lit(letters).alias("letters"), text.alias("text"))
        choice = F.when(value.rlike(pattern), kind).otherwise(choice)

    def ranked(c):
        n = F.length(c["text"])
        return F.struct(
            c["alphabet"].alias("alphabet"),
            F.length(c["letters"]).alias("size"),
            n.alias("n"),
            F.when(n >= 80, 16).when(n >= 40, 8).otherwise(4).alias("cells"),
            F.transform(F.split(c["text"], ""), lambda x: F.instr(c["letters"], x) - 1).alias("ranks"),
        )

    def tested(t):
        least = F.least(_chi_squared(t), _runs(t), _serial(t))
        return F.struct(t["alphabet"].alias("alphabet"), F.least(3 * least, F.lit(1.0)).alias("p"))

    return bind(bind(choice, ranked), tested)


def random_strings(text: Column) -> Column:
    """Tested strings: ``array<struct<start, end, value, alphabet, p, length_class>>``.

    A string needs a digit and a letter; words and numbers are not tested.
    """
    strings = F.filter(matches(text, STRING, 0, 20, MIXED), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    tested = F.transform(strings, lambda s: F.struct(s.alias("span"), randomness(s["value"]).alias("test")))
    return F.transform(
        tested,
        lambda s: F.struct(
            s["span"]["start"].alias("start"),
            s["span"]["end"].alias("end"),
            s["span"]["value"].alias("value"),
            s["test"]["alphabet"].alias("alphabet"),
            s["test"]["p"].alias("p"),
            F.floor(F.log2(F.length(s["span"]["value"]))).cast("int").alias("length_class"),
        ),
    )


def rejection_limits(strings: DataFrame, rate: float) -> dict[tuple[str, int], float]:
    """Benjamini-Hochberg limit of ``p`` per alphabet and length class.

    ``strings`` has ``value, alphabet, length_class, p``; copies of a string
    count once.  P-values are counted in ``STEPS`` steps per class, so what
    comes back is bounded whatever the number of strings.
    """
    step = F.least(F.floor(-4 * F.log10(F.greatest("p", F.lit(1e-12)))), F.lit(STEPS)).cast("int")
    counted = strings.groupBy("value", "alphabet", "length_class").agg(F.min("p").alias("p"))
    counted = counted.groupBy("alphabet", "length_class", step.alias("step")).count().collect()
    limits = {}
    for group in {(r["alphabet"], r["length_class"]) for r in counted}:
        steps = {r["step"]: r["count"] for r in counted if (r["alphabet"], r["length_class"]) == group}
        total, below = sum(steps.values()), 0
        limits[group] = 0.0
        for k in range(STEPS, -1, -1):
            below += steps.get(k, 0)
            upper = 10 ** (-k / 4)
            if upper <= rate * below / total:
                limits[group] = upper
    return limits


def find_secrets(df: DataFrame, text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """``df`` with ``secrets``: ``array<struct<start, end, kind, value>>`` by start.

    Spans of known forms are always there.  A string of no known form is added
    as ``random`` if the tests do not reject it at false discovery ``rate``
    and no known form overlaps it.  NULL and empty texts have no spans.  An
    existing column ``secrets`` is replaced.
    """
    text = F.coalesce(ref(text_col), F.lit(""))
    strings = df.select(F.explode(random_strings(text)).alias("s")).select("s.value", "s.alphabet", "s.length_class", "s.p")
    limits = rejection_limits(strings, rate)
    entries = [F.lit(v) for (alphabet, size), limit in sorted(limits.items()) for v in (f"{alphabet}:{size}", limit)]
    limit_of = F.create_map(*entries) if entries else F.create_map(F.lit(""), F.lit(0.0))

    def span(kind, order):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"))

    known = F.concat(*[F.transform(matches(text, p, g, n, p), span(k, i)) for i, (k, p, g, n) in enumerate(KNOWN)])
    passed = F.filter(
        random_strings(text), lambda s: s["p"] > F.coalesce(limit_of[F.concat_ws(":", s["alphabet"], s["length_class"])], F.lit(0.0))
    )
    held = df.withColumn("secrets", F.struct(known.alias("known"), F.transform(passed, span("random", len(KNOWN))).alias("random")))
    added = F.filter(
        F.col("secrets.random"),
        lambda s: ~F.exists(F.col("secrets.known"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    spans = F.transform(
        F.array_sort(F.concat(F.col("secrets.known"), added)),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")),
    )
    return held.withColumn("secrets", spans)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k, *_ in KNOWN], F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
