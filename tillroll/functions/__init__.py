"""Column expressions shared by all jobs: text parsing, money and date arithmetic, and business rules."""
