"""Preparing text for language-model training: filters, near-duplicate and
repeated-text removal, decontamination, mixing and chat formatting."""
