"""Jobs that learn normal behaviour from historical data where static thresholds fall short."""
