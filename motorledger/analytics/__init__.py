"""Market, lender and dealer analytics built on the cleaned registrations."""
