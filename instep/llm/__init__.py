"""Text corpus preparation for language-model training.

Nothing else in instep depends on this package. Its operators follow these conventions unless
documented otherwise:

- A *word* is a run of characters other than ASCII whitespace. A null text is treated as empty.
- Texts are never truncated. An empty input table produces an empty output table.
- Ids are integers. Rows with a null or duplicate id are processed like any other document.
- Input columns pass through, but a column that the operator adds replaces one of the same name.
"""
