"""The models and the refresh jobs that build, store and check them."""
