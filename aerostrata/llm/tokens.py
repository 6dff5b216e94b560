"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
)
from tokenizers import Tokenizer, pre_tokenizers

from aerostrata.frames import repartition_if_small
from aerostrata.llm.arrays import sizes_to_offsets
from aerostrata.llm.texts import (
    apply_text_udf,
    iter_chunk_slices,
    release_memory,
    broadcast_method,
)

ID_BYTES = 4

# Larger chunks allow more reuse of each distinct word's encoding.
_SHARED_DICTIONARY_BYTES = 16 * 2**20

# Lowercase Latin letters followed by punctuation, excluding the apostrophe and the "<" that opens a special token.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[a-zß-öø-ÿ]*)(?P<marks>[!-&(-/:;=-@\[-`{-~]*)$"
_PROBE_TEXT = "It's  a Probe,\n\tof 12 ÉTÉ été... words?! \r\n(end)"


def _to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.ChunkedArray, list[np.ndarray]]:
    """Return each chunk's words, encoded with a shared dictionary, and each text's word offset within its chunk."""
    splits = [
        pc.ascii_split_whitespace(texts[chunk]) for chunk in iter_chunk_slices(texts)
    ]
    words = pa.chunked_array([split.values for split in splits]).dictionary_encode()
    return words, [split.offsets.to_numpy() for split in splits]


class Encoder:
    """Encodes texts with any ``tokenizers`` definition and appends ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int):
        self.definition = definition
        self.end_id = end_id
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.large_binary())]
        for chunk in iter_chunk_slices(texts):
            encodings = self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
            )
            encoded.append(
                _to_binary_array(
                    ids, ID_BYTES * sizes_to_offsets(list(map(len, encodings)))
                )
            )
        return pa.concat_arrays(encoded)

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as little-endian uint32, treating null as empty text."""
        encoded = self._encode(texts.fill_null("") if texts.null_count else texts).cast(
            pa.binary()
        )
        return pc.binary_join_element_wise(
            encoded, self.end_id.to_bytes(ID_BYTES, "little"), b""
        )


class WordEncoder(Encoder):
    """Encoder optimized for BPE tokenizers that lowercase, drop whitespace and use an end-of-word suffix.

    Produces the same ids as :class:`Encoder` several times faster by tokenizing each distinct word once.
    Most words are plain letters with optional trailing punctuation. Those two parts go directly to the
    BPE model, bypassing the expensive normalization and pre-tokenization steps.
    """

    def __init__(self, definition: str, end_id: int):
        super().__init__(definition, end_id)
        self.merger = Tokenizer(self.tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), byte_level]
        )
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[
            [
                token_id
                for token, token_id in self.tokenizer.get_vocab().items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        if not suffix or self._encode(probe) != super()._encode(probe):
            raise ValueError("this tokenizer does not treat words one by one")

    def _merge(self, parts: pa.Array) -> pa.Array:
        """Return the BPE token ids of parts that need no normalization or splitting. Empty parts have no ids."""
        dict_encoded = parts.dictionary_encode()
        distinct = dict_encoded.dictionary
        id_chunks = [np.empty(0, "<u4")]
        for chunk in iter_chunk_slices(distinct):
            (encoding,) = self.merger.encode_batch_fast(
                [" ".join(distinct[chunk].to_numpy(zero_copy_only=False))]
            )
            id_chunks.append(np.array(encoding.ids, "<u4"))
        ids = np.concatenate(id_chunks)
        word_offsets = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        offsets = word_offsets[
            sizes_to_offsets(pc.binary_length(distinct).to_numpy() > 0)
        ]
        return _to_binary_array(ids, ID_BYTES * offsets).take(dict_encoded.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(
            pc.ascii_lower(words), _PLAIN_WORD_PATTERN
        ).flatten()
        plain_ids = pc.binary_join_element_wise(
            self._merge(letters),
            self._merge(punctuation),
            pa.scalar(b"", pa.large_binary()),
        )
        return pc.replace_with_mask(
            plain_ids,
            plain_ids.is_null(),
            super()._encode(words.filter(plain_ids.is_null())),
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _dictionary_encode_words(texts)
        release_memory()
        ids_by_word = self._encode_words(words.chunk(0).dictionary)
        encoded = []
        release_memory()
        for chunk, offsets in zip(words.chunks, text_offsets, strict=True):
            _, word_offsets, data = ids_by_word.take(chunk.indices).buffers()
            encoded.append(
                _to_binary_array(data, np.frombuffer(word_offsets, np.int64)[offsets])
            )
        return pa.concat_arrays(encoded)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_seq_len: int,
    by_word: bool = False,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per piece: ``key``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so null or empty text produces one token. Documents longer
    than ``max_seq_len`` tokens are split into full-length pieces and a remainder. ``start`` is the piece's
    token offset in the document, and ``ids`` holds its token ids as little-endian uint32. Duplicate rows and
    null keys are encoded normally, other columns are ignored, and empty input returns no rows.

    ``tokenizer_file`` is read on the driver. Set ``by_word`` to use :class:`WordEncoder`.
    """
    encoder = (WordEncoder if by_word else Encoder)(
        Path(tokenizer_file).read_text("utf-8"), end_id
    )
    texts = repartition_if_small(
        docs.select(col(key).alias("key"), col(text_col).alias("text")), "key"
    )
    ids = apply_text_udf(
        broadcast_method(docs.sparkSession, encoder.ids),
        "binary",
        "text",
        _SHARED_DICTIONARY_BYTES,
    )
    encoded = texts.select("key", ids.alias("all"))
    piece_bytes = ID_BYTES * max_seq_len
    pieces = transform(
        sequence(lit(1), length("all"), lit(piece_bytes)),
        lambda pos: substring("all", pos, piece_bytes),
    )
    return encoded.select("key", posexplode(pieces).alias("piece", "ids")).select(
        col("key").alias(key),
        "piece",
        (col("piece").cast("bigint") * max_seq_len).alias("start"),
        expr(f"length(ids) div {ID_BYTES} AS length"),
        "ids",
    )
