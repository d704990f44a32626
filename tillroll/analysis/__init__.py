"""Dashboard analytics for revenue, products, customer segments, cohorts and returns."""
