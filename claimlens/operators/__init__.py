"""Reusable distributed operators: size-checked broadcast, exact ranked
selection, global ranking without a single-partition window, iterative
trimming and gap-based sessions."""
