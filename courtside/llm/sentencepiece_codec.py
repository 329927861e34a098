"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is parsed and rebuilt as a ``tokenizers`` model: its character
normaliser, the white-space marker, BPE merges or unigram scores, and the byte
pieces that spell characters outside the vocabulary. As no piece of a usual
model continues past the start of a new word, a text's ids are the ids of its
words, each with the white space before it. Every distinct word is therefore
encoded once, in multithreaded batches. The ``sentencepiece`` library encodes it,
too, only to show whether the ids are the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from courtside.llm.columns import add_fields

MARK = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4
FIELDS = ["ids", "n_tokens", "parity", "restored"]
#: Bytes of words and ids that a task remembers, about, before it starts afresh.
REMEMBERED = 16 << 20
#: Bytes that remembering a word takes besides its characters and ids.
OVERHEAD = 200
#: Texts that are encoded or decoded at a time.
TOGETHER = 100


def merge_order(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to put a piece together from two others, best piece first."""
    pairs = [
        (-score, piece[:cut], piece[cut:])
        for piece, score in scores.items()
        for cut in range(1, len(piece))
        if piece[:cut] in scores and piece[cut:] in scores
    ]
    return [(left, right) for _, left, right in sorted(pairs, key=lambda pair: pair[0])]


def rebuild(model: bytes) -> Tokenizer:
    """The ``tokenizers`` counterpart of a SentencePiece BPE or unigram model."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    trainer, rules, pieces = spec.trainer_spec, spec.normalizer_spec, spec.pieces
    if any(p.type == USER_DEFINED for p in pieces) or trainer.treat_whitespace_as_suffix or not rules.escape_whitespaces:
        raise ValueError("models with user-defined pieces, white-space suffixes or plain spaces are not supported")
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    if trainer.model_type == trainer.BPE:
        scores = {p.piece: p.score for p in pieces if p.type == NORMAL}
        core = models.BPE(
            vocab={p.piece: i for i, p in enumerate(pieces)}, merges=merge_order(scores),
            unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback,
        )
    elif trainer.model_type == trainer.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, trainer.byte_fallback)
    else:
        raise ValueError("only BPE and unigram models are supported")
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(MARK)] if rules.add_dummy_prefix else []
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    strip = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


class Codec:
    """Encodes texts word by word, with every distinct word checked against the original library."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.tokenizer = rebuild(model)
        # Words are normalised with their text, and then encoded as they are.
        self.normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, normalizers.Sequence([])
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.prefixed = spec.normalizer_spec.add_dummy_prefix
        self.identity = not spec.normalizer_spec.precompiled_charsmap and not spec.normalizer_spec.remove_extra_whitespaces
        # A piece that runs on into the next word would tie words together.
        self.apart = self.prefixed and not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in spec.pieces)
        self.words = re.compile(f"{MARK}+[^{MARK}]*" if self.apart else "(?s).+")
        self.opens = np.array([p.piece.startswith(MARK) for p in spec.pieces])
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()  # words that the two libraries encode differently
        self.changed: set[str] = set()  # words that decoding doesn't give back
        self.held = 0  # bytes of all these

    def normalised(self, text: str) -> str:
        """The text as the model sees it, with marks for spaces."""
        if self.identity:
            return (MARK * self.prefixed + text).replace(" ", MARK) if text else ""
        return self.normalizer.normalize_str(text)

    def learn(self, words: list[str]) -> None:
        """Encode words with the rebuilt tokenizer, and note those that the original library encodes differently."""
        plain = [w for w in words if w.startswith(MARK) and w.count(MARK) == 1] if self.apart else []
        rest = [w for w in words if not w.startswith(MARK) or w.count(MARK) != 1] if self.apart else words
        # Words are joined to longer texts, as both libraries take long over many short ones.
        groups = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        for group, (ours, theirs, same) in zip(groups, self.both(["".join(group) for group in groups])):
            starts = np.flatnonzero(self.opens[ours])
            if ours != theirs or not same or len(starts) != len(group):
                rest += group
                continue
            ids = np.array(ours, np.int32)
            self.known.update(zip(group, (part.tobytes() for part in np.split(ids, starts[1:]))))
        for word, (ours, theirs, same) in zip(rest, self.both(rest)):
            self.known[word] = np.array(ours, np.int32).tobytes()
            if ours != theirs:
                self.differing.add(word)
            if not same:
                self.changed.add(word)

    def both(self, texts: list[str]) -> list[tuple[list[int], list[int], bool]]:
        """Ids of normalised texts by the rebuilt tokenizer and by the original library, and whether decoding the former gives the text back."""
        rebuilt = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        original = self.original.encode([t[self.prefixed :] for t in texts])
        mark = [self.original.piece_to_id(MARK)]  # which the original library adds to no empty text
        original = [mark if text == MARK else ids for text, ids in zip(texts, original)]
        decoded = self.decode(rebuilt)
        return [(a, b, text.replace(MARK, " ")[self.prefixed :] == c) for text, a, b, c in zip(texts, rebuilt, original, decoded)]

    def forget(self) -> None:
        """Drop all remembered words."""
        self.known, self.differing, self.changed, self.held = {}, set(), set(), 0

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool, bool]]:
        """For each text its ids as 32-bit integers, whether both libraries agree on them, and whether they decode to the text."""
        if self.held >= REMEMBERED:
            self.forget()
        normal = [self.normalised(text) for text in texts]
        cut = [self.words.findall(text) for text in normal]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        self.learn(new)
        self.held += sum(len(word) + len(self.known[word]) + OVERHEAD for word in new)
        return [
            (
                b"".join(map(self.known.__getitem__, words)),
                not self.differing or self.differing.isdisjoint(words),
                text == whole.replace(MARK, " ")[self.prefixed :] and (not self.changed or self.changed.isdisjoint(words)),
            )
            for text, whole, words in zip(texts, normal, cut)
        ]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """The codec of a model, kept between the tasks of a worker."""
    return Codec(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (token ids, no begin or end marks), ``n_tokens``, ``parity`` and ``restored`` to each row.

    ``parity`` says that the rebuilt tokenizer and the ``sentencepiece``
    library gave the same ids; those returned are the former's.
    ``restored`` says that the ids decode to the very text. A
    null or empty text has no ids. Repeated rows are encoded alike; columns
    named like the new ones give way, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("ids array<int>, n_tokens long, parity boolean, restored boolean")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(shared.value)
        for batch in batches:
            found = [row for i in range(0, len(batch), TOGETHER) for row in own.encode([t or "" for t in batch[i : i + TOGETHER].to_pylist()])]
            sizes = np.array([len(ids) // 4 for ids, _, _ in found], np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids for ids, _, _ in found), np.int32)))
            flags = [pa.array([row[i] for row in found], pa.bool_()) for i in (1, 2)]
            yield pa.StructArray.from_arrays([lists, pa.array(sizes), *flags], FIELDS)
        own.forget()

    return add_fields(docs, encoded(F.col(text)), FIELDS)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; null or no ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(shared.value)
        for batch in batches:
            parts = (batch[i : i + TOGETHER].to_pylist() for i in range(0, len(batch), TOGETHER))
            yield pa.array([text for part in parts for text in own.decode([i or [] for i in part])], pa.string())

    return docs.withColumn(into, decoded(F.col(ids)))
