"""Readers for landing files, the compatibility API and input tables, plus versioned lake tables."""
