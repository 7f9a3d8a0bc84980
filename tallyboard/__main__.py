from tallyboard.cli import main

main()
