"""Operations for preparing language-model training text: deduplication, decontamination, scoring, packing."""
