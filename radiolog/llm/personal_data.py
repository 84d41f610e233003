"""Personal data in texts, by weakly supervised labelling.

Patterns propose candidate spans. Three labelers, which each know one thing, vote on every
candidate: its exact shape, lists of known prefixes and domains, and the words before it.
Expectation-maximisation estimates from their agreement how reliable each is, and the
resulting probabilities train a small span classifier. Everything that touches texts is an
SQL expression; only the counts of vote combinations, a few thousand at most whatever the
corpus, come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm.scratch import read_corpus_table, stored

_LOCAL = "[A-Za-z0-9._%+-]"
#: Kinds of personal data in the order of reports, with the pattern that proposes spans.
#: Possessive repeats and looks at the character before a run keep matching linear.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{32,}+",
}
#: Characters without which a text has no span of the kind; such texts are not searched.
NEEDED = {"email": "@", "phone": "+"}
#: Kinds that are found by their exact shape alone; the classifier only adds to them.
EXACT = ("email", "ip", "card", "phone")
#: Known beginnings or ends of real values, by kind.
KNOWN = {
    "email": r"(?i)(@(gmail|yahoo|outlook|hotmail|icloud|proton|gmx|web|mail)[a-z0-9]*\.|\.(com|org|net|edu|de|fr|es|uk)$)",
    "ip": r"^(?!0|127\.|255\.|2(2[4-9]|3[0-9])\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6[045])",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(sk-|pk_|ghp_|gho_|xox[abp]-|AKIA|AIza|eyJ)",
}
#: Words that speak for and against personal data when they stand before a value.
SPEAKING_FOR = {
    "email": r"(?i)\b(e-?mail|contact|write|from|to)\b",
    "ip": r"(?i)\b(ip|host|server|login|address|client)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|payment|account)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|whatsapp)\b",
    "secret": r"(?i)\b(token|secret|password|passwd|api_?key|key|bearer|credential)\b",
}
SPEAKING_AGAINST = r"(?i)\b(version|release|isbn|issn|doi|page|section|commit|checksum|sha1|sha256|md5|order no)\b[^\n]{0,12}$"
#: A run that letters and digits make without a break. Keys have one, unlike the paths of web
#: addresses and files, which are made of words and numbers.
UNBROKEN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{12,}"
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
_FEATURES = ("exact shape", "separators inside", "assigned or quoted", "long", "digits only")


def spans_of(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and not overlapping, as
    ``array<struct<start, end, value, before>>`` in characters; ``before`` is the text in
    front, 40 characters at most."""

    def place(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

        def add(done: Column, x: Column) -> Column:
            begin = done.at + F.char_length(x.gap)
            end = begin + F.char_length(x.value)
            span = F.struct(begin.alias("start"), end.alias("end"), x.value.alias("value"), F.right(x.gap, F.lit(40)).alias("before"))
            return F.struct(end.alias("at"), F.concat(done.spans, F.array(span)).alias("spans"))

        pairs = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        return F.when(F.size(found) == 0, F.array().cast(_SPAN)).otherwise(F.aggregate(pairs, start, add, lambda x: x.spans))

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), place)[0]


def _luhn(digits: Column) -> Column:
    def value(c: Column, i: Column) -> Column:
        n = c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def has_exact_shape(kind: str, value: Column) -> Column:
    """Whether a proposed value passes the checks that its pattern cannot make."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(^|\.)0*(25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3,})(\.|$)")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "secret":
        return value.rlike(r"^([0-9a-f]{32,}|[0-9A-F]{32,})$") | (F.length(F.regexp_replace(value, "[^0-9]", "")) >= 4)
    return F.lit(True)


def candidates(text: Column) -> Column:
    """Proposed spans of all kinds with the labelers' votes (1 for, -1 against, 0 none)
    and the classifier's features as bits."""

    def judge(kind: str, number: int):
        def of(x: Column) -> Column:
            exact = has_exact_shape(kind, x.value)
            known = x.value.rlike(KNOWN[kind])
            context = F.when(x.before.rlike(SPEAKING_FOR[kind]), 1).when(x.before.rlike(SPEAKING_AGAINST), -1).otherwise(0)
            features = (
                exact,
                x.value.rlike(r"[ ().-]"),
                x.before.rlike(r"""[=:"'<(]\s*$"""),
                F.char_length(x.value) >= 16,
                x.value.rlike(r"^[0-9]+$"),
            )
            return F.struct(
                F.lit(number).alias("kind"),
                x.start.alias("start"),
                x.end.alias("end"),
                exact.alias("exact"),
                F.when(exact, 1).otherwise(-1).alias("shape_vote"),
                F.when(known, 1).otherwise(0 if kind in ("email", "secret") else -1).alias("list_vote"),
                context.alias("context_vote"),
                sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(features)), F.lit(0)).alias("features"),
            )

        return of

    def spans(kind: str) -> Column:
        if kind in NEEDED:
            return F.when(F.contains(text, F.lit(NEEDED[kind])), spans_of(text, PATTERNS[kind])).otherwise(F.array().cast(_SPAN))
        if kind == "secret":
            return F.filter(spans_of(text, PATTERNS[kind]), lambda x: x.value.rlike(UNBROKEN))
        return spans_of(text, PATTERNS[kind])

    return F.concat(*[F.transform(spans(kind), judge(kind, i)) for i, kind in enumerate(PATTERNS)])


def estimate_reliability(counts: list[tuple[int, tuple[int, ...], float]], rounds: int = 50) -> list[float]:
    """Probability that each combination of (kind, votes), seen so many times, is personal
    data: expectation-maximisation over one table of vote chances for each labeler."""
    labelers = range(len(counts[0][1])) if counts else ()
    chance = [{1: {1: 0.7, 0: 0.2, -1: 0.1}, 0: {1: 0.1, 0: 0.2, -1: 0.7}} for _ in labelers]
    prior = {kind: 0.5 for kind, _, _ in counts}
    posterior: list[float] = []
    for _ in range(rounds):
        posterior = []
        for kind, votes, _ in counts:
            yes = prior[kind] * math.prod(chance[j][1][votes[j]] for j in labelers)
            no = (1 - prior[kind]) * math.prod(chance[j][0][votes[j]] for j in labelers)
            posterior.append(yes / (yes + no))
        for kind in prior:
            own = [(p, n) for p, (k, _, n) in zip(posterior, counts) if k == kind]
            prior[kind] = (1 + sum(p * n for p, n in own)) / (2 + sum(n for _, n in own))
        for j in labelers:
            for label in (0, 1):
                weights = {v: 1.0 + 4.0 * (v == (1 if label else -1)) for v in (1, 0, -1)}
                for p, (_, votes, n) in zip(posterior, counts):
                    weights[votes[j]] += n * (p if label else 1 - p)
                chance[j][label] = {v: w / sum(weights.values()) for v, w in weights.items()}
    return posterior


def train_span_classifier(rows: list[tuple[int, int, float, float]], rounds: int = 400) -> tuple[list[float], list[float]]:
    """Logistic regression on (kind, feature bits, probability, count): a weight for each
    kind and one for each feature."""
    by_kind, by_feature = [0.0] * len(PATTERNS), [0.0] * len(_FEATURES)
    total = sum(n for *_, n in rows) or 1.0
    for _ in range(rounds):
        kind_step, feature_step = [0.001 * w for w in by_kind], [0.001 * w for w in by_feature]
        for kind, bits, p, n in rows:
            score = by_kind[kind] + sum(w for i, w in enumerate(by_feature) if bits >> i & 1)
            error = n / total * (1 / (1 + math.exp(-max(-30.0, min(30.0, score)))) - p)
            kind_step[kind] += error
            for i in range(len(by_feature)):
                feature_step[i] += error * (bits >> i & 1)
        by_kind = [w - 2 * g for w, g in zip(by_kind, kind_step)]
        by_feature = [w - 2 * g for w, g in zip(by_feature, feature_step)]
    return by_kind, by_feature


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``pii``: the spans of personal data in ``text`` as
    ``array<struct<kind, start, end, exact>>``, by kind and then start, in characters with the
    end exclusive. ``exact`` spans have the full shape of their kind; the others, and all
    secrets, are those that the trained classifier accepts.

    Null and empty texts have no spans, repeated rows are answered alike, and an existing
    column ``pii`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    proposed = stored(documents.drop("pii").withColumn("pii", candidates(text)))
    votes = ("shape_vote", "list_vote", "context_vote")
    counts = (
        proposed.select(F.explode("pii").alias("x"))
        .groupBy("x.kind", *[f"x.{v}" for v in votes], "x.features")
        .agg(F.count("*").alias("n"))
        .collect()
    )
    seen = sorted((r.kind, tuple(r[v] for v in votes), float(r.n), r.features) for r in counts)
    probability = estimate_reliability([x[:3] for x in seen])
    by_kind, by_feature = train_span_classifier([(k, bits, p, n) for (k, _, n, bits), p in zip(seen, probability)])

    names = F.array(*[F.lit(k) for k in PATTERNS])
    bias = F.array(*[F.lit(w) for w in by_kind])

    def accepted(x: Column) -> Column:
        score = sum((F.when(x.features.bitwiseAND(1 << i) > 0, w).otherwise(0.0) for i, w in enumerate(by_feature)), bias[x.kind])
        return (x.exact & (x.kind < len(EXACT))) | (score > 0)

    spans = F.transform(
        F.filter("pii", accepted),
        lambda x: F.struct(names[x.kind].alias("kind"), x.start.alias("start"), x.end.alias("end"), (x.exact & (x.kind < len(EXACT))).alias("exact")),
    )
    return proposed.withColumn("pii", spans)


def redact(found: DataFrame) -> DataFrame:
    """Replace every span of ``pii`` in ``text`` by its kind in brackets, such as
    ``[EMAIL]``; of overlapping spans the first names the whole. Null texts stay null."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), done.at + 1, x.start - done.at)
        mark = F.concat(F.lit("["), F.upper(x.kind), F.lit("]"))
        parts = F.when(x.start >= done.at, F.concat(done.parts, F.array(gap, mark))).otherwise(done.parts)
        return F.struct(F.greatest(done.at, x.end).alias("at"), parts.alias("parts"))

    in_order = F.array_sort(F.transform("pii", lambda x: F.struct(x.start.alias("start"), (-x.end).alias("last"), x.end.alias("end"), x.kind.alias("kind"))))
    rest = F.aggregate(in_order, start, add, lambda done: F.concat(F.array_join(done.parts, ""), F.substring(F.col("text"), done.at + 1, F.char_length("text"))))
    return found.withColumn("text", F.when(F.size("pii") > 0, rest).otherwise(F.col("text"))).drop("pii")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the documents of a data root: counts and a checksum of the spans
    with an exact shape, the list of all spans, and how many of them are secrets."""
    found = find_personal_data(read_corpus_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda x: x.exact & (x.kind == kind))).cast("long").alias(f"n_{kind}")

    exact = F.filter("pii", lambda x: x.exact)
    return found.select(
        "doc_id",
        *[count(kind) for kind in EXACT],
        F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("pii")).alias("spans"),
        F.size(F.filter("pii", lambda x: x.kind == "secret")).cast("long").alias("n_secret"),
    )
