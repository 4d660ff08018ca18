"""Find credentials in text, linking the parts of multipart ones.

Some strings give themselves away: assigned passwords, cloud access ids, long
hexadecimal keys. Others are weak evidence alone: a user name, an endpoint, a
random-looking string. A weak candidate is reported only when complementary
parts of a credential lie near it: a secret by an identifier, an identifier by a
secret, both by an endpoint. Near means that the two start at most ``SCOPE``
characters apart, wherever in the text they are.

Everything is one Spark expression on the text, without user functions or a
shuffle. Cheap substring tests come first, so clean text costs little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.expressions import bind, computed

VALUE = r"""["']?\x20*[:=]\x20*["']?"""

#: Strong kinds in report order, with the pattern of each.
STRONG = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)" + VALUE + "[A-Za-z0-9+/_.=-]+",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}

#: Weak kinds, reported only beside complementary parts.
WEAK = {
    "identity": r"(?i:client_id|account_id|access_key_id|username|user|login)" + VALUE + "[A-Za-z0-9@_.-]{4,}",
    "key": "(?<![A-Za-z0-9+/=])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""https?://[^\s"'<>]+|(?i:endpoint|host|server)""" + VALUE + "[A-Za-z0-9.:/-]{4,}",
}

KINDS = (*STRONG, *WEAK)
SCOPE = 300
SHORTEST_VALUE = 6
SPAN = "array<struct<start: int, kind: int, end: int>>"
MASK = "[credential]"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Spans (start, kind, end) of the non-overlapping matches, in code points."""
    number = F.lit(KINDS.index(kind))

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["found"])
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # The text between the matches gives their places.
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    matches = F.filter(pieces, lambda match: match["found"].isNotNull())
    return F.aggregate(matches, nothing, step, lambda done: done["spans"])


def _when(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(SPAN))


def _strong(text: Column) -> Column:
    """Struct with the spans of each strong kind."""

    def long_enough(span: Column) -> Column:
        match = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        value = F.regexp_extract(match, "^(?i:password|passwd|secret|token|api_?key)" + VALUE + "(.*)$", 1)
        return F.char_length(value) >= SHORTEST_VALUE

    words = bind(F.lower(text), lambda low: _any(low, "passw", "secret", "token", "api"))
    assign = F.filter(_spans(text, "assign", STRONG["assign"]), long_enough)
    return F.struct(
        _when(words, assign).alias("assign"),
        _when(text.contains("AKIA"), _spans(text, "access", STRONG["access"])).alias("access"),
        _when(text.rlike("[0-9a-f]{24}"), _spans(text, "hex", STRONG["hex"])).alias("hex"),
    )


def _any(text: Column, *words: str) -> Column:
    found = F.lit(False)
    for word in words:
        found = found | text.contains(word)
    return found


def _scopes(*parts: Column) -> Column:
    """Stretches (first, last) of the text in which a part starts at most ``SCOPE`` characters away.

    Scopes that touch are one, so there are at most as many as the text has room for.
    """

    def merged(starts: Column) -> Column:
        def apart(start: Column, other: Column) -> Column:
            return other.isNull() | (F.abs(start - other) > 2 * SCOPE)

        firsts = F.filter(starts, lambda x, i: apart(x, F.get(starts, i - 1)))
        lasts = F.filter(starts, lambda x, i: apart(x, F.get(starts, i + 1)))
        return F.zip_with(firsts, lasts, lambda x, y: F.struct((x - SCOPE).alias("first"), (y + SCOPE).alias("last")))

    return bind(F.array_sort(F.transform(F.concat(*parts), lambda part: part["start"])), merged)


def _within(part: Column, scopes: Column) -> Column:
    return F.exists(scopes, lambda scope: part["start"].between(scope["first"], scope["last"]))


def _linked(text: Column, strong: Column) -> Column:
    """Spans of the weak candidates that complementary parts support."""

    def report(identities: Column, keys: Column, endpoints: Column) -> Column:
        def supported(names: Column, secrets: Column) -> Column:
            return F.concat(
                F.filter(identities, lambda part: _within(part, secrets)),
                F.filter(keys, lambda part: _within(part, names)),
                F.filter(endpoints, lambda part: _within(part, names) & _within(part, secrets)),
            )

        names, secrets = _scopes(identities, strong["access"]), _scopes(keys, strong["assign"])
        return bind(names, lambda n: bind(secrets, lambda s: supported(n, s)))

    low = F.lower(text)
    named = bind(low, lambda x: _any(x, "client_id", "account_id", "access_key_id", "user", "login"))
    identities = _when(named, _spans(text, "identity", WEAK["identity"]))

    def with_identities(found: Column) -> Column:
        # Without any identifier no link is possible, and the text is not searched further.
        named = (F.size(found) > 0) | (F.size(strong["access"]) > 0)
        keys = _spans(text, "key", WEAK["key"])
        endpoints = _spans(text, "endpoint", WEAK["endpoint"])
        return _when(named, bind(keys, lambda k: bind(endpoints, lambda e: report(found, k, e))))

    return bind(identities, with_identities)


def _found(text: Column) -> Column:
    def of(strong: Column) -> Column:
        base = F.array_sort(F.concat(*[strong[kind] for kind in STRONG]))
        return F.struct(
            *[F.size(strong[kind]).cast("long").alias(f"n_{kind}") for kind in STRONG],
            base.alias("strong_spans"),
            F.array_sort(F.concat(base, _linked(text, strong))).alias("credential_spans"),
        )

    return bind(_strong(text), of)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ","
    )


def find_credentials(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with the credentials in its whole text.

    Adds ``n_assign``, ``n_access`` and ``n_hex`` (strong findings of each kind),
    ``strong_spans``, and ``credential_spans`` with the linked weak ones too:
    arrays of start, kind (place in ``KINDS``) and exclusive end in code points,
    in order. A null text counts as empty. A column of ``docs`` that has the name
    of a result column is replaced.
    """
    results = [*(f"n_{kind}" for kind in STRONG), "strong_spans", "credential_spans"]
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    found = computed(docs.select(row.alias("_row"), text.alias("_text")), ["_row"], _found(F.col("_text")))
    own = [F.col(f"_row.`{name}`") for name in docs.columns if name.lower() not in results]
    return found.select(*own, *results)


def mask_credentials(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every credential in its text replaced by ``MASK``.

    Texts without credentials, null ones included, stay as they are.
    """
    text = F.col(f"`{text_column}`")

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.concat(done["out"], between, F.lit(MASK))
        out = F.when(span["start"] < done["at"], done["out"]).otherwise(fresh)
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))

    masked = F.aggregate("credential_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    found = find_credentials(docs, text_column)
    kept = F.when(F.size("credential_spans") > 0, masked).otherwise(text)
    return found.withColumn(text_column, kept).select(*[F.col(f"`{name}`") for name in docs.columns])
