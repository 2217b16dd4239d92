"""Parse recipes from JSON and apply them to a fact store or a draft."""
