"""Operations on training text: deduplication, filtering, mixing, tokenizing, search and formatting."""
