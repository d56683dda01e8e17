"""Preparation of text corpora for language-model training: filters, de-duplication,
decontamination, tokenisation and archive files, each as a Spark job."""
