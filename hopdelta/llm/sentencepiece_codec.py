"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is parsed and rebuilt: its normaliser, its word marker, its
pieces with their scores (unigram models) or the merges they imply (BPE models),
and its byte fallback.  Where no piece runs across the start of a word, words
encode independently of each other; each distinct word of a batch is then encoded
once, in one multithreaded call, compared with the SentencePiece library's own
result, decoded again, and put back in place.  Other models encode whole texts.
"""

import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from hopdelta.llm.columns import batch_column, free_name, in_parts

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
#: A word with the spaces before it, the last also with those after it; or spaces alone.
WORDS = re.compile(r" *[^ ]+(?: +\Z)?| +\Z")

CODED = "struct<token_ids:array<int>, same_as_library:boolean, round_trip:boolean>"


def merges(pieces: list) -> list[tuple[str, str]]:
    """The merges of a BPE model in order: best score first, then piece number."""
    known = {p.piece for p in pieces}
    found = []
    for number, p in enumerate(pieces):
        if p.type in (NORMAL, USER_DEFINED):
            cuts = ((p.piece[:k], p.piece[k:]) for k in range(1, len(p.piece)))
            found += [(-p.score, number, cut) for cut in cuts if cut[0] in known and cut[1] in known]
    return [cut for _, _, cut in sorted(found)]


class Codec:
    """Encodes texts with a SentencePiece model given as the bytes of its file."""

    def __init__(self, model: bytes, cached_words: int = 60_000):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        self.tokenizer = build_tokenizer(proto)
        rules = proto.normalizer_spec
        plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.escape_whitespaces
        #: Words are independent if the marker stands only at the start of pieces and
        #: pieces are merged; sums of unigram scores round differently in other surroundings.
        self.by_word = (
            plain
            and proto.trainer_spec.model_type == BPE
            and rules.add_dummy_prefix
            and not proto.trainer_spec.treat_whitespace_as_suffix
            and all(MARK not in p.piece.lstrip(MARK) for p in proto.pieces)
        )
        self.starts_word = np.array([p.piece.startswith(MARK) for p in proto.pieces])
        self.cached_words = cached_words
        #: Token ids of known units, as bytes of 32-bit integers; the older half goes when both are full.
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        #: Units whose ids differ from the library's, and units that decode to something else.
        self.different: set[str] = set()
        self.changed: set[str] = set()

    def units(self, text: str) -> list[str]:
        """The parts of a text that encode on their own, each without its first marker."""
        if not self.by_word:
            return [text]
        if not text:
            return []
        words = text.replace(MARK, " ").split(" ")
        return [w[1:] for w in WORDS.findall(" " + " ".join(words))] if "" in words else words

    def learn(self, units: set[str]) -> None:
        """Encode, verify and decode units that aren't in the cache.

        Whole texts are kept for one call only.  Words without spaces go in lines of many words, which costs less than
        one by one, and are cut apart again where a token starts a word.
        """
        if not self.by_word:
            self.cache, self.different, self.changed = {}, set(), set()
        elif len(self.cache) > self.cached_words:
            self.cache, self.older = {}, self.cache
        missing = units - self.cache.keys()
        known = missing & self.older.keys()
        self.cache.update((u, self.older[u]) for u in known)
        new = list(missing - known)
        alone = [u for u in new if not u or " " in u] if self.by_word else new
        plain = [u for u in new if u and " " not in u] if self.by_word else []
        lines = [plain[i : i + 64] for i in range(0, len(plain), 64)]
        texts = [" ".join(line) for line in lines]
        for line, text, own, other, back in zip(lines, texts, *self.both(texts), strict=True):
            ids = np.array(own, np.int32)
            starts = np.flatnonzero(self.starts_word[ids])
            if own == other and len(starts) == len(line) and back == text:
                raw, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                self.cache.update((u, raw[i:j]) for u, i, j in zip(line, cuts, cuts[1:], strict=False))
            else:
                alone += line
        for unit, own, other, back in zip(alone, *self.both(alone), strict=True):
            self.cache[unit] = array("i", own).tobytes()
            if own != other:
                self.different.add(unit)
            if back != unit:
                self.changed.add(unit)

    def both(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[str]]:
        """The token ids of texts, by this tokenizer and by the library, and what the first decode to."""
        own = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return own, self.library.encode(texts, num_threads=1), self.tokenizer.decode_batch(own, skip_special_tokens=True)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool, bool]]:
        """(token ids as 32-bit integers, same as the library's, decodes to the text) of each text."""
        units = [self.units(t) for t in texts]
        self.learn(set(chain.from_iterable(units)))
        return [
            (
                b"".join(map(self.cache.__getitem__, parts)),
                self.different.isdisjoint(parts),
                MARK not in text and self.changed.isdisjoint(parts),
            )
            for text, parts in zip(texts, units, strict=True)
        ]

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=True)


def build_tokenizer(proto) -> Tokenizer:
    """The same model for the ``tokenizers`` library."""
    pieces, trainer, rules = proto.pieces, proto.trainer_spec, proto.normalizer_spec
    unknown = next((i for i, p in enumerate(pieces) if p.type == UNKNOWN), 0)
    if trainer.model_type == UNIGRAM:
        scored = [(p.piece, p.score) for p in pieces]
        tokenizer = Tokenizer(models.Unigram(scored, unk_id=unknown, byte_fallback=trainer.byte_fallback))
    elif trainer.model_type == BPE:
        vocabulary = {p.piece: i for i, p in enumerate(pieces)}
        unk = pieces[unknown].piece
        tokenizer = Tokenizer(
            models.BPE(vocabulary, merges(pieces), unk_token=unk, fuse_unk=True, byte_fallback=trainer.byte_fallback)
        )
    else:
        raise ValueError(f"model type {trainer.model_type} is neither unigram nor BPE")
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(r"\A +"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    steps.append(normalizers.Replace(" ", MARK))
    if rules.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(MARK + r"+\z"), ""))
    tokenizer.normalizer = normalizers.Sequence(steps)
    first_spaces = 1_000_000 if rules.remove_extra_whitespaces else int(rules.add_dummy_prefix)
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", first_spaces, 0)]
    )
    return tokenizer


def codec_column(model: bytes):
    """Column function from a text to its ``CODED`` form; null counts as empty.

    ``same_as_library`` says that all token ids equal the SentencePiece
    library's, ``round_trip`` that they decode to exactly the text (a text that
    itself holds the word marker reads back with a space there).
    """
    arrow = to_arrow_type(_parse_datatype_string(CODED))

    def start():
        codec = Codec(model)

        def encode(batch: pa.Array) -> pa.Array:
            coded = codec.encode([t or "" for t in batch.to_pylist()])
            ends = np.cumsum([0, *(len(ids) // 4 for ids, _, _ in coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids for ids, _, _ in coded), np.int32))
            flags = [pa.array([x[i] for x in coded], pa.bool_()) for i in (1, 2)]
            return pa.StructArray.from_arrays([ids, *flags], ["token_ids", "same_as_library", "round_trip"])

        return in_parts(encode, arrow)

    return batch_column(CODED, start)


def encode_texts(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``same_as_library`` and ``round_trip``; other columns stay.

    Columns of these names are replaced.  The driver reads the model file, so
    executors need no copy of it.
    """
    with open(model_path, "rb") as file:
        coded = codec_column(file.read())
    names, whole = ["token_ids", "same_as_library", "round_trip"], free_name(documents, "coded text")
    out = documents.withColumn(whole, coded(F.col(text)))
    return out.withColumns({name: F.col(whole)[name] for name in names}).drop(whole)


def decode_tokens(rows: DataFrame, model_path: str, token_ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the text that token ids stand for; null ids give an empty text."""
    with open(model_path, "rb") as file:
        model = file.read()

    def start():
        codec = Codec(model)
        return lambda batch: pa.array([codec.decode(ids or []) for ids in batch.to_pylist()], pa.string())

    return rows.withColumn(text, batch_column("string", start)(F.col(token_ids)))
