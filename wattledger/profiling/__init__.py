"""Data profiling and reconciliation checks that validate the source data against business rule assumptions."""
