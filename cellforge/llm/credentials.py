"""Find secrets in texts: known patterns, and values in credential context that are hard to guess.

How hard a value is to guess is the least number of guesses over all ways to cut it into words, dates, repeats, keyboard walks,
sequences and single characters. So ``password: changeme`` is told from a password that somebody chose. The cheapest cut is a shortest
path through the value's positions; it is given up once every path costs as much as a secret does.
"""

from __future__ import annotations

import base64
import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from cellforge.llm.blocks import text_blocks

#: Assignments to a credential's name (a match counts with a value of six characters), access key ids and long hexadecimal numbers.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")
#: A value in credential context: after more names and separators, in quotes with any characters, or in the user part of an address.
CONTEXT = re.compile(
    r"""(?:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[_-]?key|credentials?|auth(?:orization)?)["'\]]?\x20*(?::=|=>|[:=])\x20*"""
    r"""(?:(?:bearer|basic)\x20+)?|pass(?:word|phrase|code)\x20+is\x20+)(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>,;]+))|://[^\s:/@]*:([^\s/@]+)@""", re.IGNORECASE | re.ASCII)
#: Texts without any of these hold no match of the patterns above.
MAYBE = r"pass|pwd|secret|token|key|credential|auth|akia|://|[0-9a-f]{24}"

#: Passwords that are tried first, in this order.
FIRST_TRIED = """123456 password 12345678 qwerty 123456789 12345 1234 111111 1234567 dragon 123123 baseball abc123 football monkey letmein shadow
master 666666 qwertyuiop 123321 mustang 1234567890 michael 654321 superman 1qaz2wsx 7777777 121212 000000 qazwsx 123qwe killer trustno1 jordan
jennifer zxcvbnm asdfgh hunter buster soccer harley batman andrew tigger sunshine iloveyou charlie changeme admin welcome secret login""".split()
#: Characters often written for letters.
SPELT = str.maketrans("@4301!$57", "aaeoiisst")
DATES = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d")
KEY_ROWS = ("`1234567890-=", "\tqwertyuiop[]\\", "\tasdfghjkl;'", "\tzxcvbnm,./")
KEYS = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys) if key != "\t"}
#: Steps from a key to its neighbours; each row is shifted by half a key.
STEPS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
#: A part of up to so many characters counts as repeated when it follows itself.
REPEATED = [re.compile(rf"(.{{{n}}})\1+", re.DOTALL) for n in range(1, 17)]


@lru_cache(maxsize=2)
def ranked_words(ranks_file: str) -> dict[str, int]:
    """Words of three letters or more and how many guesses reach them, from a vocabulary that lists frequent ones first."""
    words = list(FIRST_TRIED)
    with open(ranks_file, "rb") as lines:
        words += [base64.b64decode(line.split()[0]).decode("utf-8", "replace").strip().lower() for line in lines]
    found: dict[str, int] = {}
    for word in words:
        if len(word) > 2 and (word.isalpha() or word in FIRST_TRIED):
            found.setdefault(word, len(found) + 1)
    return found


def brute_force(character: str) -> float:
    """The logarithm of how many characters are tried before this one."""
    return math.log10(10 if character.isdigit() else 26 if character.isascii() and character.isalpha() else 33 if character.isascii() else 100)


def walks(value: str, start: int) -> Iterator[tuple[int, float]]:
    """Ends and costs of keyboard walks and of sequences such as ``abcd`` or ``4321`` from a position."""
    turns, last, end = 0, None, start + 1
    while end < len(value) and (a := KEYS.get(value[end - 1].lower())) and (b := KEYS.get(value[end].lower())):
        step = b[0] - a[0], b[1] - a[1]
        if step not in STEPS or turns > 8:
            break
        turns, last, end = turns + (step != last), step, end + 1
        if end - start > 2:
            yield end, math.log10(len(KEYS) * (end - start)) + turns * math.log10(len(STEPS))
    end = start + 1
    while end < len(value) and value[start].isalnum() and value[end].isalnum() and ord(value[end]) - ord(value[end - 1]) == ord(value[start + 1]) - ord(value[start]) in (1, -1):
        end += 1
        if end - start > 2:
            yield end, math.log10(2 * 36 * (end - start))


def segments(value: str, start: int, words: dict[str, int], longest: int) -> Iterator[tuple[int, float]]:
    """Where a part of a value that starts here can end, and the logarithm of the guesses it takes."""
    yield start + 1, brute_force(value[start])
    for end in range(start + 3, min(len(value), start + longest) + 1):
        part = value[start:end]
        lower = part.lower()
        for word, extra in ((lower, 1), (lower.translate(SPELT), 2)):
            if word in words:
                yield end, math.log10(words[word] * extra * (1 if part == lower else 2))
    if date := DATES.match(value, start):
        yield date.end(), math.log10(150 if date.end() - start == 4 else 150 * 366 * 4)
    yield from walks(value, start)
    for n, pattern in enumerate(REPEATED, 1):
        if match := pattern.match(value, start):
            if match.end() - start > 2:
                once = guess_cost(match[1], words, math.inf, longest) if n > 1 else brute_force(value[start])
                yield match.end(), once + math.log10((match.end() - start) // n)


def guess_cost(value: str, words: dict[str, int], enough: float = math.inf, longest: int | None = None) -> float:
    """The logarithm (base 10) of the guesses that the cheapest cut of a value takes, or ``enough`` if it is no less."""
    longest = longest or max(map(len, words), default=0)
    open_, done = [(0.0, 0)], set()
    while open_:
        cost, at = heapq.heappop(open_)
        if cost >= enough or at == len(value):
            return min(cost, enough)
        if at not in done:
            done.add(at)
            for end, more in segments(value, at, words, longest):
                if end not in done:
                    heapq.heappush(open_, (cost + more, end))
    return enough


def find_secrets(text: str, words: dict[str, int], least_cost: float) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, number of the kind, end), in order."""
    found = [(match.start(), 0, match.end()) for match in ASSIGN.finditer(text) if len(match[2]) >= 6]
    found += [(match.start(), kind, match.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for match in pattern.finditer(text)]
    found.sort()
    longest, at, reached, guessed = max(map(len, words), default=0), 0, 0, []
    for match in CONTEXT.finditer(text):
        start, end = match.span(match.lastindex)
        while at < len(found) and found[at][0] <= start:
            reached = max(reached, found[at][2])
            at += 1
        if end > reached and guess_cost(text[start:end], words, least_cost, longest) >= least_cost:
            guessed.append((start, 3, end))
    return sorted(found + guessed)


def scan_secrets(docs: DataFrame, ranks_file: str, *, text: str = "text", least_cost: float = 10.0) -> DataFrame:
    """All columns of ``docs`` but the text, with ``secrets``: a list of ``kind``, ``start`` and ``end`` (code points, end exclusive) by start.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns, and ``guess`` for a further value in credential context that takes
    10 to the power of ``least_cost`` guesses or more. ``ranks_file`` lists a vocabulary's tokens, frequent ones first. Null and empty
    texts hold no secrets. Repeated rows are scanned one by one; a column already named ``secrets`` is replaced.
    """
    carried = [name for name in docs.columns if name not in (text, "secrets")]
    rows = docs.select(*[f"`{name}`" for name in carried], f"`{text}`")
    schema = rows.drop(text).schema.add("secrets", ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches) -> Iterator[pa.RecordBatch]:
        words = ranked_words(ranks_file)
        for batch, texts in text_blocks(batches, text):
            secrets = [[] for _ in range(len(texts))]
            maybe = pc.indices_nonzero(pc.match_substring_regex(texts, MAYBE, ignore_case=True))
            for at, one in zip(maybe.to_pylist(), texts.take(maybe).to_pylist()):
                secrets[at] = [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in find_secrets(one, words, least_cost)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in carried), pa.array(secrets, kind)], names=schema.names)

    return rows.mapInArrow(scan, schema)
