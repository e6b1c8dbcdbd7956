"""DataFrame-to-DataFrame operators: order holds, ledger metrics, change data, inventory."""
