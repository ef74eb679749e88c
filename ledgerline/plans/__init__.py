"""The lakehouse layers as DataFrame plans: Silver cleaning, the Gold star schema and reports."""
