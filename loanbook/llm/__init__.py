"""Operations on text and vector corpora that prepare training data for
language models. Each module holds one operator; :mod:`loanbook.llm.jobs`
applies them to the tables of a data folder."""
