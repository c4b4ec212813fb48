"""Pre-tokenization for byte-level BPE: split text into words that are merged independently."""

import json

import regex
from tokenizers import Tokenizer

from wardhouse.llm.corpus import WHITE_SPACE

# Visible Latin characters, which are already in NFC and behave the same in all Unicode versions.
SIMPLE_LATIN_PATTERN = regex.compile(r"[\x21-\x7e\xa1-ſ]*")
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SPLIT_PRE_TOKENIZER = {"type": "Split", "behavior": "Removed", "invert": True}
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}


def _build_byte_alphabet() -> dict[str, int]:
    """Map symbols to bytes. Visible Latin-1 bytes keep their code point; others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


BYTE_ALPHABET = _build_byte_alphabet()


def token_bytes(token: str) -> bytes:
    """Convert a token to bytes, using UTF-8 if it has characters outside the byte alphabet."""
    if all(char in BYTE_ALPHABET for char in token):
        return bytes(map(BYTE_ALPHABET.get, token))
    return token.encode()


class PreTokenizer:
    """Normalize text and split it into words as configured in a vocabulary file.

    Delegates to the `tokenizers` package, since the results depend on its Unicode tables. If the
    configuration reduces to lowercasing and a single regex, simple Latin text takes a fast path.
    """

    def __init__(self, config: dict):
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))
        self._pattern = _compile_fast_path_pattern(config)
        self.drops_space = self._pattern is not None and all(
            self.words(f"a{separator}b") == [b"a", b"b"] for separator in WHITE_SPACE
        )

    def words(self, text: str) -> list[bytes]:
        if self._pattern and SIMPLE_LATIN_PATTERN.fullmatch(text):
            return list(map(str.encode, self._pattern.findall(text.lower())))
        if (normalizer := self._library.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            token_bytes(word)
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _compile_fast_path_pattern(config: dict) -> "regex.Pattern | None":
    steps = config["pre_tokenizer"].get("pretokenizers", [])
    supports_fast_path = (
        (config["normalizer"] or {}).get("normalizers") == LOWERCASE_NORMALIZERS
        and len(steps) == 2
        and SPLIT_PRE_TOKENIZER.items() <= steps[0].items()
        and BYTE_LEVEL_PRE_TOKENIZER.items() <= steps[1].items()
        and "Regex" in steps[0]["pattern"]
    )
    pattern = (
        regex.compile(steps[0]["pattern"]["Regex"]) if supports_fast_path else None
    )
    return pattern if pattern and not pattern.groups and not pattern.match("") else None
