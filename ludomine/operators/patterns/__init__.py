"""Transactions, frequent itemsets, association rules and rule-based prediction."""
