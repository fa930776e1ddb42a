"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import map_batches
from orderloom.llm.columns import null_to_empty, expand_struct
from orderloom.runtime.scratch import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_MARGIN = 0.02
_LETTER_PATTERN = r"\p{L}"
_MIN_PASSAGE_CHARS = 200
# Compress in chunks, since a long text would act as its own dictionary and shrink the margins.
_CHUNK_BYTES = 2048
# The fast strategy with a target length leaves literals uncompressed, so output size reflects dictionary misses.
_COMPRESSION_PARAMS = dict(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=5,
    window_log=19,
    hash_log=17,
)
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_SAMPLING_RESOLUTION = 1 << 40


def train_dictionaries(
    labelled_df: DataFrame, dictionary_bytes: int = 100_000
) -> dict[str, bytes]:
    """Build a raw-content dictionary of at most ``dictionary_bytes`` from the texts of each ``lang``.

    This limit also bounds the training sample, which takes passages from as many distinct texts as
    fit. Sampling is by text hash, so duplicates count once. Rows with a null language or no letters
    are ignored.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    texts = valid_df.select("lang", "text", F.xxhash64("text").alias("draw"))
    counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Oversample by 2x because many texts are shorter than the passage width.
    widths = [
        (lang, count, max(_MIN_PASSAGE_CHARS, 2 * dictionary_bytes // count))
        for lang, count in counts
    ]
    sampling_rates = create_local_df(
        labelled_df.sparkSession,
        [
            (lang, width, 2 * dictionary_bytes / width / count)
            for lang, count, width in widths
        ],
        "lang string, width int, share double",
    )
    sampled_df = texts.join(F.broadcast(sampling_rates), "lang").filter(
        F.pmod("draw", F.lit(_SAMPLING_RESOLUTION))
        < F.col("share") * _SAMPLING_RESOLUTION
    )
    start = (
        F.pmod(
            F.hash("draw"), F.greatest(F.length("text") - F.col("width") + 1, F.lit(1))
        )
        + 1
    )
    passages = sampled_df.select(
        "lang", "draw", F.substring("text", start, F.col("width"))
    ).distinct()
    content_by_lang: dict[str, list[bytes]] = {}
    for lang, _, passage in sorted(passages.collect()):
        content_by_lang.setdefault(lang, []).append(_distinct_words(passage))
    return {
        lang: b" ".join(content)[:dictionary_bytes]
        for lang, content in content_by_lang.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` from each row's full ``text``, without a shuffle.

    The margin is the fraction of bytes the best language saves over the runner-up. Predictions below
    ``min_margin`` are rejected. The score increases with the margin from 0 towards 1, and is 0.5 at that
    threshold. Ties are broken by language name and rejected. If the text is null or has no letters,
    or there are no dictionaries, the prediction is ``und`` with score 0 and is rejected.
    """
    return expand_struct(docs, _predict_language(dictionaries, min_margin))


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.filter(~_predict_language(dictionaries, min_margin)["lang_rejected"])


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    languages = sorted(dictionaries)
    prediction_type = pa.struct(
        {
            "lang_pred": pa.string(),
            "lang_score": pa.float64(),
            "lang_rejected": pa.bool_(),
        }
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        compressors = [_build_compressor(dictionaries[lang]) for lang in languages]
        letter_regex = regex.compile(_LETTER_PATTERN)

        def predict(text: str) -> tuple[str, float, bool]:
            if not languages or not letter_regex.search(text):
                return UNDETERMINED, 0.0, True
            data = _distinct_words(text)
            sizes = [_compressed_size(compressor, data) for compressor in compressors]
            best, runner_up = sorted([*sizes, math.inf])[:2]
            margin = 1 - best / runner_up
            return (
                languages[sizes.index(best)],
                margin and margin / (margin + min_margin),
                margin < min_margin,
            )

        return pa.array(map(predict, texts.to_pylist()), prediction_type)

    return map_batches(
        null_to_empty(),
        predict_batch,
        "struct<lang_pred:string,lang_score:double,lang_rejected:boolean>",
    )


def _distinct_words(text: str) -> bytes:
    """Lowercase, strip ASCII digits and punctuation, and deduplicate words to keep only the language signal."""
    return b" ".join(
        dict.fromkeys(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        **_COMPRESSION_PARAMS, write_content_size=False
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    starts = range(0, len(data), _CHUNK_BYTES)
    return sum(
        len(compressor.compress(data[start : start + _CHUNK_BYTES])) for start in starts
    )
