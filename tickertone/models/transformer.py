"""Headline scoring with a pretrained language model exported to ONNX.

The model directory must contain ``model.onnx``, ``tokenizer.json`` and a ``config.json`` that lists the
classes in ``id2label``. Executors need the ``onnxruntime`` and ``tokenizers`` packages.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tickertone.functions.sentiment import CLASSES
from tickertone.models.text_models import BatchFunctionModel
from tickertone.sources import files

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_FILES = ("config.json", "model.onnx", "tokenizer.json")
# About twice the size of a BERT base model.
MAX_MODEL_BYTES = 900 * 2**20

_MAX_TOKENS = 512
_INFERENCE_BATCH_SIZE = 64


def class_positions(id2label: dict[str, str]) -> list[int]:
    """Return the indices of the positive, negative and neutral logits in the model's output."""
    label2id = {label.lower(): int(index) for index, label in id2label.items()}
    if set(label2id) != set(CLASSES):
        raise ValueError(
            f"the model's classes must be {', '.join(CLASSES)}, got {', '.join(label2id)}"
        )
    return [label2id[name] for name in CLASSES]


def predict_logits(texts: Sequence[str], tokenizer, session) -> np.ndarray:
    """Run inference on texts of any length.

    The tokenizer splits long texts into chunks that fit the model, and chunk logits are averaged, weighted
    by token count. Chunks of similar length are batched together to minimise padding.
    """
    encodings = tokenizer.encode_batch(list(texts))
    chunks = [
        (index, chunk)
        for index, encoding in enumerate(encodings)
        for chunk in (encoding, *encoding.overflowing)
    ]
    chunks.sort(key=lambda entry: len(entry[1]))
    input_names = [model_input.name for model_input in session.get_inputs()]
    weighted_sums = np.zeros((len(texts), len(CLASSES)))
    token_counts = np.zeros((len(texts), 1))
    for start in range(0, len(chunks), _INFERENCE_BATCH_SIZE):
        text_indices, batch = zip(
            *chunks[start : start + _INFERENCE_BATCH_SIZE], strict=True
        )
        chunk_lengths = np.array([[len(chunk)] for chunk in batch])
        mask = np.arange(max(chunk_lengths.max(), 1)) < chunk_lengths
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = [token for chunk in batch for token in chunk.ids]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        logits = session.run(None, {name: inputs[name] for name in input_names})[0]
        np.add.at(weighted_sums, list(text_indices), logits * chunk_lengths)
        np.add.at(token_counts, list(text_indices), chunk_lengths)
    return weighted_sums / np.maximum(token_counts, 1)


def _read_model_files(spark: SparkSession, model_dir: str) -> dict[str, bytes]:
    missing = sorted(set(MODEL_FILES) - set(files.list_names(spark, model_dir)))
    if missing:
        raise FileNotFoundError(f"{model_dir} lacks {', '.join(missing)}")
    files_df = spark.read.format("binaryFile").load(
        [files.join_path(model_dir, name) for name in MODEL_FILES]
    )
    if (
        sum(file.length for file in files_df.select("length").collect())
        > MAX_MODEL_BYTES
    ):
        raise ValueError(
            f"{model_dir} is too large to broadcast; load it on the executors with a BatchFunctionModel"
        )
    return {
        name: bytes(content)
        for name, content in files_df.select("_metadata.file_name", "content").collect()
    }


def transformer_model(spark: SparkSession, model_dir: str) -> BatchFunctionModel:
    """Build a text model from ``model_dir``. Files are broadcast once per executor and loaded once per worker."""
    model_files = _read_model_files(spark, model_dir)
    config = json.loads(model_files["config.json"])
    class_indices = class_positions(config["id2label"])
    max_tokens = min(config.get("max_position_embeddings", _MAX_TOKENS), _MAX_TOKENS)
    broadcast_files = spark.sparkContext.broadcast(model_files)

    def make_predict_fn():
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(broadcast_files.value["tokenizer.json"])
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            broadcast_files.value["model.onnx"], options, ["CPUExecutionProvider"]
        )
        return lambda titles: predict_logits(titles, tokenizer, session)[
            :, class_indices
        ]

    return BatchFunctionModel(make_predict_fn)
