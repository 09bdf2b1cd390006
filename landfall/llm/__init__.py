"""Operators that prepare ingested text as LLM training data. The rest of the library does not depend on them."""

from landfall.llm.chat import ChatTemplate, expand_conversations, read_back
from landfall.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from landfall.llm.exact_dedup import DigestIndex, drop_exact_copies, find_exact_copies
from landfall.llm.html_text import LineBlocks, extract_main_text
from landfall.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    join_near_duplicates,
)
from landfall.llm.language_id import LanguageModel
from landfall.llm.mixing import Mixture, mix_sources
from landfall.llm.quality import QualityModel
from landfall.llm.substring_dedup import remove_repeated_windows
from landfall.llm.suffix_dedup import remove_repeated_bytes

__all__ = [
    "ChatTemplate",
    "DigestIndex",
    "LanguageModel",
    "LineBlocks",
    "Mixture",
    "QualityModel",
    "Similarity",
    "SpacedSeeds",
    "drop_contaminated",
    "drop_exact_copies",
    "drop_near_duplicates",
    "expand_conversations",
    "extract_main_text",
    "find_contamination",
    "find_exact_copies",
    "find_near_duplicates",
    "join_near_duplicates",
    "mix_sources",
    "read_back",
    "remove_repeated_bytes",
    "remove_repeated_windows",
]
