"""Secrets in whole texts: known formats, then strings that do not compress.

Three patterns find assignments, access keys and long hexadecimal strings.  After
that, every other string that follows a sensitive word and would be as hard to guess
as 16 digits is measured by how many bytes it adds to a compressed stream that already
knows the text around it, common words and identifiers.  Names and repeated strings
add little; a random key cannot be compressed and is reported.

Letters may also be a word or name that the compressor has not seen.  They are
reported only when they follow each other unlike those of words, also where a few
digits stand between them, so a passphrase made of ordinary words is not found.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.common_words import COMMON_WORDS
from ledgerloom.llm.text import utf8_values

#: Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "novel")

#: Names that commonly stand where a secret could: they are not secrets.
IDENTIFIERS = (
    "access_token access_key_id api_endpoint api_key_header application_default_credentials auth_provider "
    "authentication_backend authorization_code aws_access_key_id aws_secret_access_key base64 bearer_token "
    "certificate_authority client_credentials client_id client_secret configuration connection_string "
    "content-type credentials_file database_url default_password development encryption_key environment "
    "example.com expires_in google_application_credentials grant_type hashed_password http_authorization id_rsa "
    "jwt_secret_key key_vault_name keystore_password localhost master_key my_secret_value oauth2_redirect_uri "
    "password_confirmation password_hash placeholder private_key_path production public_key redirect_uri "
    "refresh_token replace_me_with_your_key request.headers secret_key_base secrets_manager service_account "
    "session_cookie_name settings.SECRET_KEY sha256 ssh-rsa token_type undefined username x-api-key your_api_key_here "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
).encode()

#: A string that follows one of these words within ``REACH`` bytes is measured.
_SENSITIVE = re.compile(rb"(?i)auth|bearer|credential|private|passphrase|pwd|signature|session|salt|key|secret|token|pass")
_SENSITIVE_WORDS = (b"auth", b"bearer", b"credential", b"private", b"pass", b"pwd", b"signature", b"session", b"salt",
                    b"key", b"secret", b"token")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{9,}")
REACH = 60
AROUND = 400

#: Least bits of a random string of the same length and kinds of characters: 16 digits have 53.
LEAST_BITS = 53

#: Least size after compression, as a share of what a random string of that length keeps.
NOVELTY = 0.85

#: Bytes that the compressor's table of letter frequencies takes in a long string.
_TABLE_BYTES = 30

#: Bits that a letter of a name takes at least, given the letter before it.  Words and
#: names take about 4, random letters 6 to 7; of random strings of 16 letters one in a thousand takes less.
LETTER_BITS = 4.7

_DIGIT = re.compile(rb"[0-9]")
_DIGITS = b"0123456789"
_KNOWN_TEXT = COMMON_WORDS.encode() + IDENTIFIERS
_NO_LETTERS = re.compile(rb"[^a-z]+")

_ASSIGN = re.compile(
    rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX_RUN = re.compile(rb"x{32,}")
_HEX_MASK = bytes(ord("x") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256))


def known_formats(text: bytes, lower: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) of assignments, access keys and long hexadecimal strings, in bytes."""
    found = []
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    mask = text.translate(_HEX_MASK)
    if b"x" * 32 in mask:
        found += [(*m.span(), 2) for m in _HEX_RUN.finditer(mask)]
    return found


def bits_per_character(string: bytes) -> float:
    """Bits that a character takes in a random string of the same kinds of characters."""
    kinds = ((26, bytes.upper), (26, bytes.lower))
    letters = sum(size for size, changed in kinds if changed(string) != string)
    return math.log2((10 if _DIGIT.search(string) or not letters else 0) + letters)


def random_share(string: bytes) -> float:
    """Share of its bytes that a random string of the same length and kinds of characters keeps.

    A short string is stored as it is.  In a long one each letter takes only the
    bits that tell it from the rest of its alphabet.
    """
    return min(1.0, bits_per_character(string) / 8 + _TABLE_BYTES / len(string))


def hard_to_guess(string: bytes) -> bool:
    """Whether a random string like this one has at least ``LEAST_BITS`` bits."""
    return len(string) * bits_per_character(string) >= LEAST_BITS


def novelty(text: bytes, start: int, end: int) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, against a random string's.

    Other copies of the string itself are left out: a repeated secret is a secret.
    """
    string = text[start:end]
    around = (text[max(0, start - AROUND) : start] + b" " + text[end : end + AROUND]).replace(string, b"")
    dictionary = zstandard.ZstdCompressionDict(_KNOWN_TEXT + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False)
    added = len(packer.compress(string)) - len(packer.compress(b""))
    return added / (len(string) * random_share(string))


def _letter_codes(string: bytes) -> np.ndarray:
    """Letters as 1 to 26 whatever their case, and 0 for whatever lies between them."""
    letters = np.frombuffer(_NO_LETTERS.sub(b"`", string.lower()), dtype=np.uint8)
    return letters - ord("`")


def _pair_bits() -> np.ndarray:
    """Bits that each letter takes after each other one in common words and identifiers."""
    codes = _letter_codes(_KNOWN_TEXT)
    pairs = np.full((27, 27), 0.3)
    np.add.at(pairs, (codes[:-1], codes[1:]), 1)
    return -np.log2(pairs / pairs.sum(axis=1, keepdims=True))


_PAIR_BITS = _pair_bits()


def reads_like_words(string: bytes) -> bool:
    """Whether the letters of a string follow each other as those of words do."""
    codes = _letter_codes(string)
    return len(codes) < 2 or float(_PAIR_BITS[codes[:-1], codes[1:]].mean()) < LETTER_BITS


def is_name(string: bytes) -> bool:
    """Whether a string reads like words, with digits in at most a quarter of it or as a short number at its end."""
    name = string.rstrip(_DIGITS)
    if hard_to_guess(string[len(name) :] or b"0"):
        return False
    return bool(name) and 4 * len(_DIGIT.findall(name)) <= len(name) and reads_like_words(name)


def novel_strings(text: bytes, lower: bytes, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings near a sensitive word that neither a known format nor a dictionary explains."""
    if not any(word in lower for word in _SENSITIVE_WORDS):
        return []
    known = sorted(known)
    begins, reach = [start for start, _, _ in known], list(accumulate((end for _, end, _ in known), max))
    found, done = [], 0
    for word in _SENSITIVE.finditer(text):
        for match in _CANDIDATE.finditer(text, max(done, word.end()), word.end() + REACH + 256):
            start = match.start()
            if start > word.end() + REACH:
                break
            # The search above ends within reach of the word; the string may go on.
            done = end = _CANDIDATE.match(text, start).end()
            string, before = text[start:end], bisect_left(begins, end)
            explained = before > 0 and reach[before - 1] > start
            if explained or not hard_to_guess(string) or is_name(string):
                continue
            if novelty(text, start, end) >= NOVELTY:
                found.append((start, end, 3))
    return found


def find_secrets(text: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every finding in bytes, by start and then kind."""
    lower = text.lower()
    known = known_formats(text, lower)
    return sorted(known + novel_strings(text, lower, known), key=lambda span: (span[0], span[2]))


def scan_text(text: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every finding in characters, by start and then kind."""
    found = find_secrets(text)
    if not found or text.isascii():
        return found
    # Turn byte positions into character positions, walking through the text once.
    places, at, chars = {}, 0, 0
    for place in sorted({place for span in found for place in span[:2]}):
        chars += len(text[at:place].decode("utf-8"))
        places[place], at = chars, place
    return [(places[start], places[end], kind) for start, end, kind in found]


def secret_spans(text: Column) -> Column:
    """Findings of each whole text: array of (kind, start, end), in characters, end exclusive.

    A null or empty text has none.  Findings of different kinds may overlap.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, end, kind in scan_text(text)]
                for text in utf8_values(batch)
            ]
            yield pa.array(rows, kind_of)

    return scan.asNondeterministic()(text)


def redact_text(text: bytes, mark: bytes) -> bytes:
    """The text with every finding replaced by ``mark``; overlapping findings share one mark."""
    pieces, done = [], 0
    for start, end, _ in find_secrets(text):
        if start >= done:
            pieces += (text[done:start], mark)
        done = max(done, end)
    return b"".join([*pieces, text[done:]])


def redact(text: Column, mark: str = "[secret]") -> Column:
    """Each whole text with its findings replaced by ``mark``; a null text stays null."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [redact_text(value, mark.encode()) for value in utf8_values(batch)]
            yield pa.array(values, pa.binary()).cast(pa.string())

    return F.when(text.isNotNull(), clean.asNondeterministic()(text))
