"""Secrets in texts: fixed patterns, and strings too random to be words.

A long run of key characters is a candidate. A window slides over it while the
counts of its characters are kept up to date, so its Shannon entropy costs one
step per character whatever the window's length. A run is reported where the
entropy reaches the limit of its character class, unless the allow-list names it.
A key often hangs on a name or a path by a character that keys may hold as well, as
in ``KEY=...`` or ``id/...``. So the stretches of narrower classes inside a run are
judged too, each by its own class's limit.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricelink.llm.texts import by_slice

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
#: Runs of these lengths or more; a shorter run never hides a longer one.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_CHARS = 6

#: A cheap test that every text with a match passes, run over whole columns.
MAY_ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
MAY_ACCESS = r"AKIA[A-Z0-9]{16}"
MAY_HEX = r"[0-9a-f]{24}"

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MAY_VARY = r"[A-Za-z0-9+/_=-]{20}"
#: Character classes from narrow to wide, each with the bits a character that a random window reaches.
CLASSES = ((re.compile(r"[0-9a-fA-F-]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.6), (re.compile(r".+"), 3.8))

#: Stretches within a run that are judged by themselves: letters and digits, groups of hex digits, hex digits.
STRETCHES = (re.compile(r"[A-Za-z0-9]{20,}"),
             re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]++(?:-[0-9a-fA-F]++(?![A-Za-z0-9]))+"),
             re.compile(r"[0-9a-fA-F]{20,}"))

#: Random-looking strings that are no secrets: UUIDs, and samples of documentation.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r".*EXAMPLE.*", r"(?i:.*abcdefgh.*)",
           r".*0123456789.*")

KINDS = ("assign", "access", "hex", "entropy")


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters of ``text``."""
    window = min(window, len(text))
    if not window:
        return 0.0
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts = Counter(text[:window])
    total = least = sum(weight[n] for n in counts.values())
    for old, new in zip(text, text[window:]):
        if old != new:
            total += weight[counts[old] - 1] - weight[counts[old]]
            counts[old] -= 1
            total += weight[counts[new] + 1] - weight[counts[new]]
            counts[new] += 1
            least = min(least, total)
    return math.log2(window) - least / window


def _is_random(run: str) -> bool:
    """Whether a run has letters and digits, and an entropy that reaches its class's limit."""
    if len(run) < WINDOW or not re.search("[0-9]", run) or not re.search("[A-Za-z]", run):
        return False
    return highest_entropy(run) >= next(bits for kind, bits in CLASSES if kind.fullmatch(run))


def random_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """Candidate runs that look random; of other runs, the stretches that do.

    A string that ``allowed`` names is none, nor is any part of it.
    """
    found = []
    for match in CANDIDATE.finditer(text):
        if allowed.fullmatch(match[0]):
            continue
        if _is_random(match[0]):
            found.append(match.span())
            continue
        judged = bytearray(len(match[0]))  # 1 where a wider stretch was reported or allowed
        for stretch in STRETCHES:
            for part in stretch.finditer(match[0]):
                start, end = part.span()
                if judged.find(0, start, end) < 0:
                    continue
                named = allowed.fullmatch(part[0])
                if named or _is_random(part[0]):
                    judged[start:end] = b"\1" * (end - start)
                    if not named:
                        found.append((match.start() + start, match.start() + end))
    return found


def _any_of(patterns: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" for p in patterns) or r"(?!)")


def _spans(text: str, wanted: list[bool], allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """All spans as (start, kind, end), by start and then kind."""
    found = []
    if wanted[0]:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    if wanted[1]:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if wanted[2]:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if wanted[3]:
        found += [(start, 3, end) for start, end in random_spans(text, allowed)]
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, text_column: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Replace the text by what was found in it; all other columns are kept.

    New columns: ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256``, the
    digest of the fixed patterns' spans; and ``spans``, all of them as
    ``kind:start:end`` in characters, joined by commas. A null or empty text
    has none. ``allowed`` lists patterns of whole strings that are no secrets;
    it only silences the entropy test. Existing columns with these names are replaced.
    """
    made = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    others = [c for c in docs.columns if c not in (text_column, *made)]
    pattern = _any_of(allowed)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column(len(others)), "")
        masks = [pc.match_substring_regex(texts, p).to_pylist()
                 for p in (MAY_ASSIGN, MAY_ACCESS, MAY_HEX, MAY_VARY)]
        rows = [[], [], [], [], []]
        empty = hashlib.sha256(b"").hexdigest()
        for row, wanted in enumerate(zip(*masks)):
            spans = _spans(texts[row].as_py(), wanted, pattern) if any(wanted) else []
            base = [s for s in spans if s[1] < 3]
            for kind in range(3):
                rows[kind].append(sum(s[1] == kind for s in base))
            rows[3].append(hashlib.sha256(_joined(base).encode()).hexdigest() if base else empty)
            rows[4].append(_joined(spans))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays(
            [batch.column(i) for i in range(len(others))] + [pa.array(c, k) for c, k in zip(rows, kinds)],
            names=others + made)

    kept = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    schema = ", ".join(kept + ["n_assign long, n_access long, n_hex long, base_sha256 string, spans string"])
    return docs.select(*others, text_column).mapInArrow(by_slice(scan, text_column), schema)


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every span that ``scan_secrets`` finds replaced by ``mask``.

    Overlapping spans are masked as one. Null texts stay null.
    """
    pattern = _any_of(ALLOWED)
    at = docs.columns.index(text_column)

    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(at)
        masks = [pc.fill_null(pc.match_substring_regex(texts, p), False).to_pylist()
                 for p in (MAY_ASSIGN, MAY_ACCESS, MAY_HEX, MAY_VARY)]
        cleaned = texts.to_pylist()
        for row, wanted in enumerate(zip(*masks)):
            if any(wanted):
                text, parts, done = cleaned[row], [], 0
                for start, _, end in _spans(text, wanted, pattern):
                    if start >= done:
                        parts += [text[done:start], mask]
                    done = max(done, end)
                cleaned[row] = "".join(parts) + text[done:]
        columns = list(batch.columns)
        columns[at] = pa.array(cleaned, texts.type)
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(by_slice(apply, text_column), docs.schema)
