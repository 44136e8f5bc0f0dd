"""Procedures that modify stored tables. Each can be interrupted at any point and safely rerun."""
