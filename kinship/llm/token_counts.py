"""Token counts of documents without tokenizing most of them.

Before the job, every string of the vocabulary is encoded alone; those that
give exactly one token are proven whole tokens.  In a text, a pre-token that is
such a string counts one without any merging; only the rest is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from kinship.llm.bpe import PRE_TOKEN, ByteBpe, Memo, read_tokenizer

_PRE_TOKEN = regex.compile(PRE_TOKEN)


def whole_tokens(content: str) -> frozenset[str]:
    """The vocabulary strings that are text and encode alone as one token."""
    tokenizer = Tokenizer.from_str(content)
    strings = sorted({tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())})
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1 and "\ufffd" not in s)


class Counter:
    """Counts tokens of texts."""

    def __init__(self, content: str, whole: frozenset[str]):
        self.bpe, self.whole = ByteBpe(content), whole
        self.lengths = Memo(self._count_piece)

    def _count_piece(self, piece: str) -> int:
        if piece in self.whole:
            return 1
        tokens = _PRE_TOKEN.findall(piece)
        merge = self.bpe.encoding.encode_ordinary
        return sum(1 if t in self.whole else len(merge(t)) for t in tokens)

    def count(self, text: str) -> int:
        special = self.bpe.special
        return sum(1 if part in special else sum(map(self.lengths.__getitem__, self.bpe.pieces(part)))
                   for part in self.bpe.parts(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens): one row per document, a null text being empty.

    Counts equal those of the ``tokenizers`` library for the byte-level BPE
    file at ``tokenizer_path`` without added begin or end tokens.
    """
    content = read_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((content, whole_tokens(content)))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(*shared.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in batch["text"]],
                                "n_tokens": [counter.count(t) for t in batch["text"]]})

    schema = T.StructType([source.schema["id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return source.mapInPandas(run, schema)
