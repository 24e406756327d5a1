from airshed.cli import main

main()
