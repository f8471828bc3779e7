"""Operators: DataFrame -> DataFrame transforms for rules, settlement and reconciliation."""
