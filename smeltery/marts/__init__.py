"""Data marts for analysts, built on the cleaned sales data and the star schema."""
