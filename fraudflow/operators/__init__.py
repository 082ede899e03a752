"""DataFrame-to-DataFrame operators: cleaning, summaries, rules, accounts, graphs."""
