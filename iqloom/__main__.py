from iqloom.cli import main

main()
