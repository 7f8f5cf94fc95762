"""Find personal data by labelers that vote, weighed by how reliable they prove.

Complete e-mail addresses, IP addresses, card and phone numbers are found by pattern
and always reported.  Looser spans (a phone number without its country, an address
spelled "name (at) host", a social security number) are only candidates.  Four
labelers vote on every span, for, against or not at all: its pattern, a check of its
digits, a gazetteer, and the words before it.  Expectation-maximisation over the votes
of the whole corpus estimates how often each labeler is right, without any labels, and
how likely each span is personal data.  A logistic classifier learns those likelihoods
from the votes and the span's shape, and decides which candidates are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.packed_counts import stored

KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("local_phone", "spelled_email", "social_security")
LABELERS = ("pattern", "digits", "gazetteer", "context")

HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that cannot begin a match at its first digit cannot at a later one.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]+)+", re.I)
DIGIT = re.compile("[0-9]")

# Top-level domains, first digits of card issuers, and toll-free or service area codes.
DOMAINS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "it", "nl", "eu", "info"}
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
SERVICE_CODES = ("800", "888", "877", "866", "900")
# Words before a span that speak for and against personal data.
FOR = re.compile(r"\b(?:e-?mail|mail|contact|call|phone|tel|mobile|fax|card|visa|ssn|social security|reach|write to)\b", re.I)
AGAINST = re.compile(r"\b(?:version|isbn|issn|order|invoice|page|figure|table|chapter|serial|part|model|build)\b", re.I)
CONTEXT_CHARS = 40

SPAN = "struct<kind:string,start:long,end:long,votes:array<int>,shape:array<int>>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _is_local(text[start - 1]):
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_local(char: str) -> bool:
    return char.isascii() and (char.isalnum() or char in "._%+-")


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Complete addresses and numbers, by kind and then by start."""
    found = [("email", start, end) for start, end in _emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        for kind, pattern, fewest, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
            for match in pattern.finditer(text):
                digits = "".join(DIGIT.findall(match[0]))
                if fewest <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                    found.append((kind, *match.span()))
    return found


def loose_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates that no complete span overlaps."""
    patterns = []
    if DIGIT.search(text):
        patterns += [("local_phone", LOCAL_PHONE), ("social_security", SOCIAL_SECURITY)]
    if re.search(r"[(\[]at[)\]]", text, re.I):
        patterns.append(("spelled_email", SPELLED_EMAIL))
    return [(kind, *m.span()) for kind, pattern in patterns for m in pattern.finditer(text)
            if not any(start < m.end() and m.start() < end for _, start, end in known)]


def votes(text: str, kind: str, start: int, end: int) -> list[int]:
    """Each labeler's vote: 1 for personal data, -1 against, 0 for none."""
    span = text[start:end]
    digits = "".join(DIGIT.findall(span))
    pattern = int(kind in KINDS)
    if kind == "social_security":
        check = 1 if digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" else -1
    elif kind in ("phone", "local_phone"):
        check = 1 if len(set(digits[-7:])) > 2 else -1
    else:
        check = int(kind in ("card", "ip"))
    if kind in ("email", "spelled_email"):
        listed = 1 if re.split(r"[^A-Za-z]+", span.lower().rstrip(")] "))[-1] in DOMAINS else -1
    elif kind == "card":
        listed = 1 if digits.startswith(ISSUERS) else -1
    elif kind in ("phone", "local_phone"):
        listed = -1 if digits[-10:-7] in SERVICE_CODES else 0
    else:
        listed = 0
    before = text[max(0, start - CONTEXT_CHARS):start]
    return [pattern, check, listed, int(bool(FOR.search(before))) - int(bool(AGAINST.search(before)))]


def estimate_reliability(ballots: np.ndarray, times: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely each ballot's span is personal data, and each labeler's chances of its votes.

    ``ballots`` has a row per distinct set of votes, seen ``times`` times.  The chances are
    by truth (no, yes), labeler and vote (against, for); a labeler that does not vote says
    nothing.  A majority vote starts the estimate.  Both truths are equally likely beforehand:
    complete addresses and numbers are most spans, and say little about the others.
    """
    likely = np.clip(0.5 + ballots.sum(axis=1) / (2 * ballots.shape[1]), 0.1, 0.9)
    chances = np.full((2, ballots.shape[1], 2), 0.5)
    for _ in range(rounds):
        for truth, weight in enumerate(((1 - likely) * times, likely * times)):
            for place, vote in enumerate((-1, 1)):
                # Two votes of belief that a labeler is rather right than wrong.
                chances[truth, :, place] = weight @ (ballots == vote) + (2 if truth == place else 1)
        chances /= chances.sum(axis=2, keepdims=True)
        weight_of_vote = np.log(chances[1] / chances[0])
        fit = (ballots < 0) @ weight_of_vote[:, 0] + (ballots > 0) @ weight_of_vote[:, 1]
        likely = 1 / (1 + np.exp(-np.clip(fit, -500, 500)))
    return likely, chances


def _features(ballots: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(ballots)), ballots > 0, ballots < 0, shapes]).astype(float)


def train_classifier(features: np.ndarray, likely: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier that learns likelihoods, by Newton's method."""
    weights = np.zeros(features.shape[1])
    share = times / max(times.sum(), 1)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (likely - guess)) - 1e-3 * weights
        curve = (features * (share * guess * (1 - guess))[:, None]).T @ features + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def _shape(text: str, start: int, end: int) -> list[int]:
    """Whether a letter or digit touches the span on either side, and whether it has blanks."""
    return [int(text[start - 1:start].isalnum() or text[end:end + 1].isalnum()), int(" " in text[start:end])]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, spans)`` per row: ``kind``, ``start`` and ``end`` of all personal data.

    Spans are in code points, the end exclusive, by kind in the order of ``KINDS`` and
    ``LOOSE_KINDS`` and then by start.  A null text is empty; null ids stay; repeated rows
    are searched each and count each in the estimates.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                known = known_spans(text)
                found.append([{"kind": kind, "start": start, "end": end, "votes": votes(text, kind, start, end),
                               "shape": _shape(text, start, end)}
                              for kind, start, end in [*known, *loose_spans(text, known)]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPANS)], names=["doc_id", "spans"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(search, f"doc_id {id_type}, spans array<{SPAN}>"), "personal-data-spans")
    # Votes and shapes take few values, so this is a small table for any corpus.
    seen = found.select(F.explode("spans").alias("span")).groupBy("span.votes", "span.shape").count().collect()
    if not seen:
        return found.select("doc_id", F.transform("spans", _place).alias("spans"))
    ballots, shapes = np.array([row["votes"] for row in seen]), np.array([row["shape"] for row in seen])
    times = np.array([row["count"] for row in seen], float)
    likely, _ = estimate_reliability(ballots, times)
    weights = train_classifier(_features(ballots, shapes), likely, times).tolist()

    def chosen(span: Column) -> Column:
        terms = [F.lit(weights[0])]
        count = len(LABELERS)
        terms += [F.when(span["votes"][i] > 0, weights[1 + i]).when(span["votes"][i] < 0, weights[1 + count + i])
                  .otherwise(0.0) for i in range(count)]
        terms += [span["shape"][i] * weights[1 + 2 * count + i] for i in range(shapes.shape[1])]
        return span["kind"].isin(*KINDS) | (sum(terms[1:], terms[0]) > 0)

    return found.select("doc_id", F.transform(F.filter("spans", chosen), _place).alias("spans"))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("votes", pa.list_(pa.int32())), ("shape", pa.list_(pa.int32()))]))


def _place(span: Column) -> Column:
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document: how much of each complete kind, and where all is."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
