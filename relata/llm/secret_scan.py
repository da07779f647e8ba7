"""Find secrets in text: fixed patterns, and strings that look random.

Two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are trained from labelled samples.  A long stretch of a
string is a secret if it is likelier under the first by enough bits a character,
whatever words stand before and after it.  Everything runs as SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{12,}"
_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
_LEAST = 20  # characters of a random stretch
_STRING = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{_LEAST},}}"
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1  # the characters of _STRING lie in this range

# Common parts of identifiers in program text, for ordinary samples.
_PARTS = """
account action address array assert async backup balance batch binary bucket buffer build cache callback channel
chapter check child client cluster code column commit common compare config connection container content context
control convert counter country create currency current customer data database date default delete delivery detail
device directory document download driver email enable encode entry error event example export factory field file
filter folder format forward function gateway general group handler header height history image import index
information input instance integer interface internal invoice item language latest length level library license
limit listener loader local location manager message method metric minimum model module monitor number object
option order original output package parameter parent partition password payment period pipeline policy position
preview printer process product profile project property provider public query random range reader receiver record
region register release remote report request reserve resource response result return schedule schema screen
""".split()


def labelled_samples(spark: SparkSession, n: int = 3000) -> DataFrame:
    """``(sample, secret)``: ``n`` random strings and ``n`` ordinary identifiers.

    Random strings are digests in three notations; identifiers join common
    parts in the usual ways.  Both are made up from row numbers.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    code = F.base64(F.unhex(digest))
    parts = F.lit(_PARTS)
    picked = [F.initcap(F.element_at(parts, (F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(_PARTS))) + 1).cast("int")))
              for i in range(4)]
    way = F.col("id") % 6
    return spark.range(n).select(F.explode(F.array(
        F.struct(F.when(F.col("id") % 3 == 0, digest).when(F.col("id") % 3 == 1, code)
                 .otherwise(F.upper(F.translate(code, "+/=", ""))).alias("sample"), F.lit(True).alias("secret")),
        F.struct(F.when(way == 0, F.concat(*picked)).when(way == 1, F.lower(F.concat_ws("_", *picked)))
                 .when(way == 2, F.upper(F.concat_ws("_", *picked))).when(way == 3, F.lower(F.concat(*picked)))
                 .when(way == 4, F.lower(F.concat_ws("/", *picked))).otherwise(F.lower(F.concat_ws("-", *picked)))
                 .alias("sample"), F.lit(False).alias("secret")))).alias("s")).select("s.*")


def train(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Bits by which each character pair speaks for a random string.

    The table is as large as the squared alphabet, however many samples
    there are.  Samples that are NULL or shorter than two characters, and
    pairs outside the alphabet of :data:`_STRING`, teach nothing.
    """
    chars = F.split("sample", "")
    pairs = F.zip_with(chars, F.slice(chars, 2, F.greatest(F.length("sample"), F.lit(1))),
                       lambda a, b: F.struct(F.ascii(a).alias("a"), F.ascii(b).alias("b")))
    inside = [F.col(c).between(_FIRST, _FIRST + _CODES - 1) for c in "ab"]
    counts = samples.select("secret", F.explode(pairs).alias("p")).select("secret", "p.*") \
        .where(inside[0] & inside[1]).groupBy("secret", "a", "b").count().collect()
    times = {(r["secret"], r["a"] - _FIRST, r["b"] - _FIRST): r["count"] for r in counts}

    def bits(secret: bool, a: int, b: int) -> float:
        row = sum(times.get((secret, a, x), 0) for x in range(_CODES))
        return math.log2((times.get((secret, a, b), 0) + smoothing) / (row + smoothing * _CODES))
    return [bits(True, a, b) - bits(False, a, b) for a in range(_CODES) for b in range(_CODES)]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _pair_bits(string: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of each character pair of a string, in bits."""
    table = F.split(F.lit(",".join(f"{bits:.4f}" for bits in model)), ",").cast("array<double>")
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - _FIRST)
    return _let(codes, lambda own: F.transform(F.slice(own, 2, F.greatest(F.size(own) - 1, F.lit(0))), lambda code, i:
                                               F.coalesce(F.get(table, F.get(own, i) * _CODES + code), F.lit(0.0))))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def randomness(string: Column, model: list[float]) -> Column:
    """The mean log-likelihood ratio of a string in bits per character pair."""
    return _let(_pair_bits(string, model), lambda bits: _sum(bits) / F.greatest(F.size(bits), F.lit(1)))


def random_stretches(string: Column, model: list[float], min_bits: float) -> Column:
    """Where a string looks random, as an array of ``(start, end)``.

    A string with a :func:`randomness` of ``min_bits`` is one stretch.  In any
    other, every stretch of 20 characters or more that reaches ``min_bits`` is
    found in one pass: the likeliest one counts, and it is complete when 20
    further characters make it no likelier.  Stretches are fitted to the signs
    that part words, so that no end of a secret is left out.
    """
    def closed(s: Column) -> Column:
        """The stretches so far, the open one included."""
        return F.when(s["end"] > 0, F.concat(s["found"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))) \
            .otherwise(s["found"])

    def search(gains: Column) -> Column:
        # total: gain up to the character ``at``; behind: gain up to the last place where a stretch ending there can
        # start; low, low_at: the least of those; best, start, end: the open stretch, without one if end is 0.
        def follow(s: Column, gain: Column) -> Column:
            at = s["at"] + 1
            done = (s["end"] > 0) & (at >= s["end"] + _LEAST - 1)
            moved = F.struct(
                at.alias("at"), (s["total"] + gain).alias("total"),
                (s["behind"] + F.when(at >= _LEAST, F.get(gains, at - _LEAST)).otherwise(0.0)).alias("behind"),
                F.when(~done, s["low"]).alias("low"), s["low_at"].alias("low_at"), s["best"].alias("best"),
                s["start"].alias("start"), F.when(done, 0).otherwise(s["end"]).alias("end"),
                F.when(done, closed(s)).otherwise(s["found"]).alias("found"))
            return _let(_let(moved, lower), better)

        def lower(s: Column) -> Column:
            new = (s["at"] >= _LEAST - 1) & (s["low"].isNull() | (s["behind"] < s["low"]))
            return s.withField("low", F.when(new, s["behind"]).otherwise(s["low"])) \
                .withField("low_at", F.when(new, s["at"] - (_LEAST - 1)).otherwise(s["low_at"]))

        def better(s: Column) -> Column:
            score = s["total"] - s["low"]
            new = F.coalesce((score >= 0) & ((s["end"] == 0) | (score > s["best"])), F.lit(False))
            return F.struct(*[s[c].alias(c) for c in ("at", "total", "behind", "low", "low_at")],
                            F.when(new, score).otherwise(s["best"]).alias("best"),
                            F.when(new, s["low_at"]).otherwise(s["start"]).alias("start"),
                            F.when(new, s["at"] + 1).otherwise(s["end"]).alias("end"), s["found"].alias("found"))

        zero = F.lit(0)
        return F.aggregate(gains, F.struct(
            zero.alias("at"), F.lit(0.0).alias("total"), F.lit(0.0).alias("behind"), F.lit(None).cast("double").alias("low"),
            zero.alias("low_at"), F.lit(0.0).alias("best"), zero.alias("start"), zero.alias("end"),
            F.array().cast("array<struct<start:int,end:int>>").alias("found")), follow, closed)

    def fitted(s: Column) -> Column:
        part = F.substring(string, s["start"] + 1, s["end"] - s["start"])
        signs = [F.length(F.regexp_extract(part, p, 0)) for p in ("^[/_=-]+", "(?<![/_-])[/_-]+$")]
        before = F.regexp_extract(F.substring(string, F.lit(1), s["start"]), "(?<![A-Za-z0-9+])[A-Za-z0-9+]*$", 0)
        after = F.regexp_extract(F.substring(string, s["end"] + 1, F.length(string)), "^[A-Za-z0-9+]*=*", 0)
        return F.struct(
            (s["start"] + F.when(signs[0] > 0, signs[0]).otherwise(-F.length(before))).alias("start"),
            (s["end"] + F.when(signs[1] > 0, -signs[1]).otherwise(F.length(after))).alias("end"))

    def join(found: Column, s: Column) -> Column:
        last = F.get(found, F.size(found) - 1)
        return F.when(last["end"] > s["start"], F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(
            F.struct(last["start"].alias("start"), s["end"].alias("end"))))).otherwise(F.concat(found, F.array(s)))

    def apart(found: Column) -> Column:
        long = F.filter(F.transform(found, fitted), lambda s: s["end"] - s["start"] >= _LEAST)
        return F.aggregate(long, F.array().cast("array<struct<start:int,end:int>>"), join)

    whole = F.array(F.struct(F.lit(0).alias("start"), F.length(string).alias("end")))
    return _let(F.transform(_pair_bits(string, model), lambda bits: bits - min_bits), lambda gains: F.when(
        _sum(gains) >= 0, whole).otherwise(apart(search(gains))))


def _spans(text: Column, pattern: str, kind: str, group: int, keep=None, parts=None) -> Column:
    """Matches of ``pattern`` that pass ``keep(group text)``, as ``(start, kind number, end)``.

    With ``parts`` instead, the ``(start, end)`` it finds within each match.
    The text between matches gives their places; both functions used here
    walk over the same leftmost matches.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
                         .alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))

        def span(first: Column, last: Column) -> Column:
            return F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), last.alias("end"))
        if parts is None:
            new = F.when(keep(x["part"]), F.array(span(start, end)))
        else:
            new = F.transform(parts(x["part"]), lambda p: span(start + p["start"], start + p["end"]))
        return F.struct(end.alias("at"), _let(F.when(x["match"].isNotNull(), new), lambda own: F.when(
            F.size(own) > 0, F.concat(so_far["spans"], own)).otherwise(so_far["spans"])).alias("spans"))
    return F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda end: end["spans"])


def scan(docs: DataFrame, model: list[float], id_col: str = "doc_id", text_col: str = "text",
         min_bits: float = 0.25) -> DataFrame:
    """``(id_col, base, added)``: the secrets in each whole text.

    ``base`` holds assigned passwords and tokens, access keys and long
    hexadecimal strings; ``added`` holds other stretches of 20 characters or
    more whose :func:`randomness` is at least ``min_bits`` (see
    :func:`random_stretches`) and that touch no base span.  Spans are ``(start, kind, end)`` in code points, the end
    exclusive, by start and then kind; ``kind`` is a name of :data:`KINDS`.
    NULL and empty texts have none.  Repeated rows are kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    small = F.lower(text)
    named = small.contains("passw") | small.contains("secret") | small.contains("token") | small.contains("api")
    base = F.sort_array(F.concat(
        F.when(named, _spans(text, _ASSIGN, "assign", 1, lambda value: F.length(value) >= 8)).otherwise(none),
        F.when(text.contains("AKIA"), _spans(text, _ACCESS, "access", 0, lambda _: F.lit(True))).otherwise(none),
        F.when(text.rlike(_HEX), _spans(text, _HEX, "hex", 0, lambda _: F.lit(True))).otherwise(none)))
    looks = F.when(text.rlike(_STRING), _spans(
        text, _STRING, "random", 0, parts=lambda s: random_stretches(s, model, min_bits))).otherwise(none)
    found = docs.select(F.col(id_col), base.alias("base"), looks.alias("looks"))
    apart = F.filter("looks", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))

    def named_kind(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.element_at(F.lit(list(KINDS)), s["kind"] + 1).alias("kind"), s["end"].alias("end")))
    return found.select(id_col, named_kind(F.col("base")).alias("base"), named_kind(apart).alias("added"))
