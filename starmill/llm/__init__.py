"""Operations on text corpora for language-model training: near copies, repeats,
leaked test items, licences, markup, quality, toxicity, token counts and formats."""
