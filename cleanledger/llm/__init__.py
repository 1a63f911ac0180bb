"""Operators for preparing language-model training data: language
identification, duplicate removal, tokenizing and packing, personal data,
page rules and nearest neighbours. Each module holds one operator; `queries`
applies them to a folder of tables."""
