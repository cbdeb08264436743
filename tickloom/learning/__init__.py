"""Machine learning models trained on the gold tables to predict alerts and put them in context."""
