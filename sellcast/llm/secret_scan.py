"""Secrets in texts: known forms, and strings that zstandard cannot compress.

Known forms are credential assignments, access keys and long hexadecimal
strings.  Other long strings in the wake of a word such as ``auth`` or ``key``
are judged by novelty: how many bytes a string adds to the compressed text
around it, when the compressor already knows common identifiers.  An ordinary
name repeats what is around it or in the dictionary and costs a few bytes, a
random key costs about as much as it is long.  Strings without digits are judged
by their letter pairs instead, since a text of letters makes any letters cheap to
compress, and names in capitals dear.  Strings that follow such a string
with only line breaks and signs between them are judged alike, so a key on many
lines or a token in several parts is found to its end.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellcast.llm.common import text_slices

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_BYTES = re.compile(rb"[0-9a-f]{24}")
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

#: Words that make a string after them sensitive.
CONTEXT_WORDS = ("auth", "bearer", "cert", "cookie", "credential", "key", "pass", "private", "pwd", "secret",
                 "session", "signature", "token")
CONTEXT = re.compile("|".join(CONTEXT_WORDS), re.ASCII | re.IGNORECASE)
CANDIDATE = re.compile(r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_=-]{16,}")  # the letter of an escaped line break is none of it

#: What may stand between the parts of one secret: signs, white space and escaped line breaks.
BETWEEN = re.compile(r"(?:\\[nrt]|[\W_])*")

#: A private key on several lines, and a signed token of dotted parts that starts like ``{"`` in base 64.
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(.*?)(?=-----(?:END|BEGIN)|\Z)", re.DOTALL)
KEY_HEADER = re.compile(r"(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset): (?:(?!\\[nr]).)*")
KEY_LINE = re.compile(r"\\[nrt]|([A-Za-z0-9+/=]+)")
#: It starts where a run of its characters starts, so that no run is read more than once.
TOKEN = re.compile(r"(?:(?<![A-Za-z0-9_-])|(?<=\\[nrt]))eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]*){1,3}\.[A-Za-z0-9_-]+")

#: Identifiers and phrases that the compressor knows beforehand.
IDENTIFIERS = (
    "authorization authentication application configuration environment variable production development staging "
    "default example placeholder username password credentials certificate signature private_key public_key "
    "access_key secret_key api_key client_id client_secret session_id refresh_token access_token bearer "
    "content-type application/json charset=utf-8 https://www.example.com/ http://localhost:8080/ "
    "getElementById addEventListener createElement toString valueOf instanceof undefined function return const "
    "import export class public static void private protected string integer boolean double null true false "
    "SELECT FROM WHERE INSERT INTO VALUES UPDATE DELETE CREATE TABLE PRIMARY KEY NOT NULL VARCHAR TIMESTAMP "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 1234567890 xxxxxxxxxxxxxxxx 0000000000000000"
)

#: Ordinary words and names, next to the identifiers, that teach which letters follow each other.
ORDINARY = """
and with that this from have which their there about would other could these people should between through another because
without however government development information different important international knowledge question something
everything understanding responsibility environment management company keyboard passage author certain
getValue setName isEmpty hasNext makeFile readLine writeObject parseString formatDate handleRequest buildQuery loadModule
checkStatus updateRecord deleteUser createIndex listItems addRow removeNode findParent openSocket closeStream sendMessage
buffer context manager factory provider service controller component interface abstract iterator sequence exception warning
error timeout callback thread process memory network server client response header payload encoder decoder compiler
expression operator argument parameter attribute property method object instance array vector matrix column schema database
transaction wrapped exec ctypes xml http url json ascii unicode
und der die das nicht eine einen mit auf werden zwischen durch gesellschaft verantwortung wissenschaft geschwindigkeit
entwicklung bundesregierung versicherung krankenhaus arbeitsplatz wirtschaft zusammenhang beziehung freundschaft verordnung
rechtsprechung sprache zeitung jahrhundert
les des une est que pour dans avec sont cette mais comme gouvernement aujourd connaissance toujours quelque plusieurs entre
pendant environnement changement travail
los las una por con para del como pero este cuando desarrollo gobierno conocimiento responsabilidad universidad mientras
siempre trabajo empresa ciudad nuestro
"""
DIGIT = re.compile("[0-9]")
WORD_CHARACTER = re.compile("[A-Za-z0-9]")
NO_LETTERS = re.compile("[^a-z]+")


def pair_costs(words: str, smoothing: float = 4.0) -> dict[tuple[str, str], float]:
    """Bytes that the second of two letters costs after the first, by the pairs in ``words``; a blank is a word's end."""
    words = NO_LETTERS.sub(" ", words.lower())
    letters, pairs = Counter(words), Counter(zip(words, words[1:]))
    alphabet = " " + string.ascii_lowercase
    return {(a, b): -math.log2((pairs[a, b] + smoothing * (letters[b] + 1) / (len(words) + len(alphabet)))
                               / (letters[a] + smoothing)) / 8 for a in alphabet for b in alphabet}


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("novelty", T.DoubleType())]))


class SecretScanner:
    """Finds the secrets of one text at a time.

    ``reach``: characters before a string in which a context word counts.
    ``around``: characters on each side that the string is compressed with.
    ``min_novelty``: bytes per character, added to the compressed text or by
    letter pairs, from which a string is reported."""

    def __init__(self, reach: int = 48, around: int = 256, min_novelty: float = 0.7):
        self.reach, self.around, self.min_novelty = reach, around, min_novelty
        known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)
        self.costs = pair_costs(IDENTIFIERS + ORDINARY)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Bytes that ``text[start:end]`` adds to its compressed surroundings, per character.

        Further copies of the string, or of the value in ``name=value``, are
        taken out of the surroundings first: a secret is one however often it
        stands there.  The margin keeps copies cut off at the ends out too."""
        value = text[start:end].rstrip("=").rpartition("=")[2]
        copy = value if len(value) >= 16 else text[start:end]
        first, last = max(0, start - self.around), min(len(text), end + self.around)
        ahead, behind = min(first, len(copy)), min(len(text) - last, len(copy))
        before = text[first - ahead:start].replace(copy, "")[ahead:]
        after = text[end:last + behind].replace(copy, "")
        after = after[:max(0, len(after) - behind)]
        surroundings = (before + after).encode()
        more = len(self.compressor.compress(surroundings + text[start:end].encode()))
        return max(0, more - len(self.compressor.compress(surroundings))) / (end - start)

    def oddity(self, letters: str) -> float:
        """Bytes per character that a string without digits costs by its letter pairs; repeated pieces count once."""
        plain = f" {NO_LETTERS.sub(' ', letters.lower())}"
        return sum(self.costs[a, b] for _, a, b in set(zip(" " + plain, plain, plain[1:]))) / len(letters)

    def scan(self, raw: bytes) -> list[tuple[str, int, int, float]]:
        """(kind, start, end, novelty) by start, then kind; offsets in characters, end exclusive."""
        lower = raw.lower()
        assigned = any(w in lower for w in ASSIGN_WORDS)
        sensitive = assigned or any(w.encode() in lower for w in CONTEXT_WORDS)
        if not (sensitive or b"AKIA" in raw or HEX_BYTES.search(raw)):
            return []
        text = raw.decode("utf-8", "replace")
        spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if assigned else []
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        found = [(*s, self.novelty(text, *s[1:])) for s in spans]
        if sensitive:
            whole = [(*s, self.novelty(text, *s)) for s in self._whole(text)
                     if not any(a <= s[0] and s[1] <= b for _, a, b in spans)]
            taken = sorted([s[1:] for s in spans] + [s[:2] for s in whole])
            found += [("novel", *s) for s in whole]
            found += self._novel(text, taken)
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    def _whole(self, text: str):
        """(start, end) of private keys and signed tokens, whose parts need not all be novel."""
        for m in KEY_BLOCK.finditer(text):
            body = KEY_HEADER.sub(lambda h: " " * len(h[0]), m[1])
            lines = [x.span(1) for x in KEY_LINE.finditer(body) if x[1]]
            long = sum(b - a for a, b in lines if b - a >= 16)
            if long > 0.8 * sum(b - a for a, b in lines):  # otherwise words between two quoted marks
                yield m.start(1) + lines[0][0], m.start(1) + lines[-1][1]
        for m in TOKEN.finditer(text):
            if CONTEXT.search(text, max(0, m.start() - self.reach), m.start()):
                yield m.span()

    def _novel(self, text: str, taken: list[tuple[int, int]]):
        at, last = 0, None  # ``last``: where the latest sensitive string ends
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            while at < len(taken) and taken[at][1] <= start:
                last = max(last or 0, taken[at][1])
                at += 1
            if at < len(taken) and taken[at][0] < end:
                continue
            follows = last is not None and BETWEEN.fullmatch(text, last, start)
            if follows or CONTEXT.search(text, max(0, start - self.reach), start):
                last = end
                value = self.novelty(text, start, end) if DIGIT.search(m[0]) else self.oddity(m[0])
                if value >= self.min_novelty:
                    yield "novel", start, end, value
            elif last is not None and WORD_CHARACTER.search(m[0]):
                last = None  # nothing after this string follows the secret directly


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """(id_col, spans) for every document; ``spans`` is an array of kind,
    start, end and novelty, empty for a text that is null, empty or clean.
    ``settings`` are those of :class:`SecretScanner`.  Rows are independent:
    repeated ids and null ids come back as given."""

    def run(batches):
        scanner = SecretScanner(**settings)
        for batch in batches:
            for b in text_slices(batch, 1):
                spans = [[dict(zip(("kind", "start", "end", "novelty"), s)) for s in scanner.scan(t or b"")]
                         for t in b.column(1).cast(pa.binary()).to_pylist()]
                yield pa.record_batch([b.column(0), pa.array(spans, ARROW_SPANS)], [id_col, "spans"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, T.StructType([rows.schema[id_col], T.StructField("spans", SPANS)]))


ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                  ("novelty", pa.float64())]))


def redact(text: str, spans, mark: str = "[secret]") -> str:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""
    out, at = [], 0
    for start, end in sorted((s[1], s[2]) for s in spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", **settings) -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced by ``mark``; other
    columns and null texts stay as they are."""

    def run(batches):
        scanner = SecretScanner(**settings)
        for batch in batches:
            at = batch.schema.names.index(text_col)
            for b in text_slices(batch, at):
                texts = b.column(at).cast(pa.binary()).to_pylist()
                for i, t in enumerate(texts):
                    if t and (spans := scanner.scan(t)):
                        texts[i] = redact(t.decode("utf-8", "replace"), spans, mark).encode()
                yield b.set_column(at, text_col, pa.array(texts, pa.binary()).cast(b.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
