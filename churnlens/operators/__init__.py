"""DataFrame-in, DataFrame-out operators: lifecycle, filters, overview, risk, features, model, quality."""
