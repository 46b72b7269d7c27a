"""Dataset contracts: data model, rules, discovery, inventory and validation."""
