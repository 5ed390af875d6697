"""Encode documents to token ids and decode them with a byte-level BPE vocabulary.

The tokenizer file's normaliser and split pattern produce the words, which `merge_table` encodes.
Texts are never shuffled, and each worker encodes a word only once while it remains cached.

`encode`, `decode` and `round_trip` return one row per input row with its `doc_id`, including
duplicates and null ids. Other columns are dropped, and empty input gives empty output. Null or
empty text encodes to an empty list, a null or empty list decodes to an empty string, and long
texts are never truncated.
"""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quadpulse.llm import words
from quadpulse.llm.arrays import sizes_to_offsets, reduce_segments, to_list_array
from quadpulse.llm.merge_table import MergeTable
from quadpulse.llm.tasks import (
    Batches,
    map_batches,
    chunk_slices,
    text_chunk_slices,
    sanitize_text,
)
from quadpulse.llm.tokenizer_files import PROBE_TEXTS

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_IDS_PER_CHUNK = 1 << 20
# The ByteLevel pre-tokenizer's built-in split pattern.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches NUL and code points that are unassigned in older Unicode versions.
_UNUSUAL_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cf}\x01-\x9f]"
# Marks special tokens. It cannot collide with a word, as no word has whitespace after a letter.
_SPECIAL_TOKEN_PREFIX = "special "
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each full `text` to `ids` as the tokenizers library does, adding no special tokens."""
    return _map_texts(
        docs, tokenizer_path, lambda _, ids: {"ids": ids}, "ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` to `text`, keeping special tokens and skipping null and unknown ids."""
    codec = encoded_df.sparkSession.sparkContext.broadcast(BpeCodec(tokenizer_path))

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_slices(
                batch["ids"].value_lengths().to_numpy(), _IDS_PER_CHUNK
            ):
                texts = codec.value.decode(batch["ids"][chunk])
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "text": texts})

    ids = F.coalesce("ids", F.array()).cast("array<long>").alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each `text` to `ids` and decode them back to `decoded` in a single pass."""

    def build_columns(codec: BpeCodec, ids: pa.Array) -> dict[str, pa.Array]:
        return {"ids": ids, "decoded": codec.decode(ids)}

    return _map_texts(
        docs, tokenizer_path, build_columns, "ids array<int>, decoded string"
    )


def _map_texts(
    docs: DataFrame, tokenizer_path: str, build_columns: Callable, schema: str
) -> DataFrame:
    codec = docs.sparkSession.sparkContext.broadcast(BpeCodec(tokenizer_path))

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                columns = build_columns(
                    codec.value, codec.value.encode(batch["text"][chunk])
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **columns})

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return map_batches(texts_df, encode_batches, f"doc_id long, {schema}")


class BpeCodec:
    """Table-driven BPE encoder and decoder. Rejects tokenizers it cannot reproduce exactly."""

    def __init__(self, tokenizer_path: str):
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        config = json.loads(config_json)
        _validate_bpe_config(config)
        model = config["model"]
        vocab = tokenizer.get_vocab()
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._around_specials = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        self._unusual = "|".join(
            [_UNUSUAL_CHAR_PATTERN, *map(re.escape, self._specials)]
        )
        self._word_pattern = regex.compile(_word_pattern(config["pre_tokenizer"]))

        alphabet = sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get)
        suffix = model.get("end_of_word_suffix")
        self._inner = np.array([vocab[symbol] for symbol in alphabet])
        self._final = np.array([vocab[symbol + (suffix or "")] for symbol in alphabet])
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            [*self._inner.tolist(), *self._final.tolist()],
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            size=max(vocab.values()) + 1,
        )
        self._known_words = words.PieceCache(self._encode_words)
        self._known_pieces = words.PieceCache(self._encode_pieces)

        tokens = [
            tokenizer.id_to_token(token_id)
            for token_id in range(max(vocab.values()) + 1)
        ]
        self._has_decoder = config["decoder"] is not None
        token_bytes = [self._spelling(token) if token else None for token in tokens]
        self._spellings = pa.array([*token_bytes, None], pa.binary())

        tokenizer.no_truncation()
        tokenizer.no_padding()
        expected = [
            tokenizer.encode(probe, add_special_tokens=False).ids
            for probe in PROBE_TEXTS
        ]
        if self.encode(pa.array(PROBE_TEXTS)).to_pylist() != expected:
            raise ValueError("the tokenizer cannot be applied word by word")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        batch = words.split_words(texts)
        return _concat_encodings(
            self._known_pieces(batch.vocabulary), batch.codes, batch.bounds
        )

    def symbols(self, normalized_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of each byte in the words, and the offsets that delimit each word."""
        utf8_bytes, offsets = words.to_utf8_buffer(normalized_words)
        symbol_ids = self._inner[utf8_bytes]
        last_indices = offsets[1:] - 1
        symbol_ids[last_indices] = self._final[utf8_bytes[last_indices]]
        return symbol_ids, offsets

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode ids to text. If no decoder is configured, join with spaces like `tokenizers`."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = sizes_to_offsets(encoded.value_lengths().to_numpy())
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = sizes_to_offsets(reduce_segments(is_known, offsets))
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._has_decoder else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. The fast path normalises in one call and splits by the word pattern."""
        fallback_mask = words.matches_regex(pieces, self._unusual)
        normalized = iter(
            self._normalize("\0".join(pieces.filter(~fallback_mask).to_pylist())).split(
                "\0"
            )
        )
        all_words, offsets = [], [0]
        for index, needs_fallback in enumerate(fallback_mask.tolist()):
            if needs_fallback:
                all_words += self._unusual_words(pieces[index].as_py())
            else:
                all_words += self._word_pattern.findall(next(normalized))
            offsets.append(len(all_words))
        dict_array = pa.array(all_words, pa.large_string()).dictionary_encode()
        return _concat_encodings(
            self._known_words(dict_array.dictionary), dict_array.indices, offsets
        )

    def _unusual_words(self, piece: str) -> Iterator[str]:
        """Fall back to the library's pre-tokenizer, whose Unicode version may differ from ours."""
        for part in filter(None, self._around_specials.split(piece)):
            if part in self._specials:
                yield _SPECIAL_TOKEN_PREFIX + part
            else:
                for word, _ in self._pre_tokenizer.pre_tokenize_str(
                    self._normalize(part)
                ):
                    yield bytes(map(_SYMBOL_TO_BYTE.get, word)).decode()

    def _encode_words(self, unique_words: pa.Array) -> pa.ListArray:
        encoded = to_list_array(*self.merges.encode(*self.symbols(unique_words))).cast(
            _TOKEN_IDS_TYPE
        )
        prefixed_specials = pa.array(
            [_SPECIAL_TOKEN_PREFIX + token for token in self._specials],
            unique_words.type,
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], _TOKEN_IDS_TYPE
        )
        special_indices = (
            pc.index_in(unique_words, prefixed_specials).fill_null(-1).to_numpy()
        )
        indices = np.where(
            special_indices < 0,
            np.arange(len(unique_words)),
            len(unique_words) + special_indices,
        )
        return pa.concat_arrays([encoded, special_ids]).take(indices)

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _spelling(self, token: str) -> bytes:
        if self._has_decoder and all(symbol in _SYMBOL_TO_BYTE for symbol in token):
            return bytes(map(_SYMBOL_TO_BYTE.get, token))
        return token.encode()


def _concat_encodings(encodings: pa.ListArray, indices, offsets) -> pa.ListArray:
    """Concatenate the encodings selected by each segment of `indices` into one list."""
    selected = encodings.take(indices)
    return to_list_array(selected.values, selected.offsets.to_numpy()[offsets])


def _word_pattern(pre_tokenizer: dict | None) -> str:
    match (pre_tokenizer or {}).get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(
        "only byte-level tokenizers that find words by one pattern are supported"
    )


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        "merges" not in model
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(option)
            for token in added_tokens
            for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_symbol_to_byte() -> dict[str, int]:
    """Map ByteLevel alphabet symbols to byte values.

    Printable bytes represent themselves; the rest use consecutive code points from U+0100.
    """
    printable = {ord(symbol) for symbol in ByteLevel.alphabet() if ord(symbol) < 256}
    remapped = enumerate(sorted(set(range(256)) - printable), start=256)
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte for code_point, byte in remapped
    }


_SYMBOL_TO_BYTE = _build_symbol_to_byte()
