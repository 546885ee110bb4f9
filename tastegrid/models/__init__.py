"""The six recommender models. Each fitted model consists of a few DataFrames and scores users in batch."""
