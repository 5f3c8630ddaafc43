"""Operators exposed by the CLI, with wrappers that take simple options for layouts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripline.llm import (
    bpe,
    chat,
    decontamination,
    licenses,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_store,
)
from tripline.llm.toxicity import ToxicityModel, score_toxicity
from tripline.llm.toxicity_training import MAX_EXAMPLES, fit_toxicity
from tripline.sources import files


def format_turns(turns: DataFrame) -> DataFrame:
    """Format a table of completed turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return chat.format_conversations(chat.turns_as_events(turns))


def write_even_shards(
    docs: DataFrame,
    folder: str,
    count: int,
    shards_per_rack: int = 2,
    racks_per_region: int = 2,
) -> None:
    """Write documents to a new folder as ``count`` equal shards, one subfolder per shard."""
    layout = sharding.even_layout(count, shards_per_rack, racks_per_region)
    sharding.write_shards(docs, layout, folder)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, model: str, max_examples: int = MAX_EXAMPLES
) -> None:
    """Train a toxicity model on labeled documents and save it as an editable JSON file."""
    fitted_model = fit_toxicity(docs, labels, max_examples=max_examples)
    files.write_text(docs.sparkSession, model, fitted_model.to_json())


def apply_toxicity(docs: DataFrame, model: str) -> DataFrame:
    """Score documents with a toxicity model loaded from a JSON file."""
    return score_toxicity(
        docs, ToxicityModel.from_json(files.read_text(docs.sparkSession, model))
    )


COMMANDS = (
    quality.assess_quality,
    quality.drop_low_quality,
    simhash.near_duplicate_groups,
    simhash.drop_near_duplicates,
    decontamination.find_contamination,
    decontamination.drop_contaminated,
    secret_scan.find_secrets,
    secret_scan.redact_secrets,
    licenses.scan_licenses,
    learn_toxicity,
    apply_toxicity,
    chat.format_conversations,
    format_turns,
    bpe.encode_texts,
    bpe.decode_ids,
    write_even_shards,
    token_store.write_token_files,
    token_store.read_token_files,
)
